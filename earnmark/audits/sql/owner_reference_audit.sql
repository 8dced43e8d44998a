SELECT h.order_id, count(o.order_id) AS loose_rows,
       count(*) FILTER (o.order_ref = h.order_id::VARCHAR) AS exact_rows,
       count(DISTINCT o.sales_user_id) AS user_count,
       CASE WHEN loose_rows = 0 THEN 'no_row' WHEN user_count = 0 THEN 'no_user'
            WHEN user_count > 1 THEN 'conflict' WHEN loose_rows > 1 THEN 'repeated'
            WHEN exact_rows = 0 THEN 'loose_only' END AS finding
FROM order_header h
LEFT JOIN {{loose_owners}} o ON o.order_id = h.order_id
GROUP BY h.order_id
HAVING finding IS NOT NULL
