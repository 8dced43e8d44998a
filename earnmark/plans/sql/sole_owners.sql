SELECT h.order_id, min(o.sales_user_id) AS sales_user_id
FROM order_header h
JOIN order_owner o ON o.order_ref = h.order_id::VARCHAR AND o.sales_user_id >= 0
GROUP BY h.order_id
