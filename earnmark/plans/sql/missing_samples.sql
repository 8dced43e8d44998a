SELECT sample_id, count(DISTINCT order_id) AS order_count, min(order_id) AS first_order_id
FROM {{standard_orders}}
WHERE problem = 'missing_sample'
GROUP BY sample_id
