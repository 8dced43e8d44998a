WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_date, order_id) AS n,
           row_number() OVER (
               PARTITION BY customer_id, sales_user_id ORDER BY created_date, order_id) AS own_n
    FROM order_header
    JOIN {{sole_owners}} o USING (order_id)
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
)
SELECT customer_id, row_number() OVER spells AS spell_no, sales_user_id,
       min(created_date) AS valid_from, lead(min(created_date)) OVER spells AS valid_to,
       count(*) AS order_count
FROM numbered
GROUP BY customer_id, sales_user_id, n - own_n
WINDOW spells AS (PARTITION BY customer_id ORDER BY min(n))
