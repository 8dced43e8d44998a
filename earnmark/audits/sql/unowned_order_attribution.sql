WITH orders AS (
    SELECT * FROM order_header LEFT JOIN {{sole_owners}} o USING (order_id)
), bases AS (
    SELECT customer_id, created_date, max(order_id) AS order_id,
           arg_max(sales_user_id, order_id) AS sales_user_id
    FROM orders
    WHERE sales_user_id IS NOT NULL
    GROUP BY customer_id, created_date
)
SELECT o.order_id, o.customer_id, b.order_id AS basis_order_id,
       b.sales_user_id AS suggested_user_id,
       (o.created_date::DATE - b.created_date::DATE)::INT AS gap_days
FROM orders o
ASOF LEFT JOIN bases b ON b.customer_id = o.customer_id AND o.created_date >= b.created_date
WHERE o.sales_user_id IS NULL
