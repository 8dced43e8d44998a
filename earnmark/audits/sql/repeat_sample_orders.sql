SELECT o.order_id, o.sample_id, min(o.sales_user_id) AS sales_user_id,
       l.order_id AS kept_order_id, l.sales_user_id AS kept_user_id,
       (a.revenue_payment + a.revenue_refund)::DECIMAL(22, 8) AS discarded_revenue,
       lower(h.note) IS NOT DISTINCT FROM 'redraw' AS noted_redraw
FROM {{standard_orders}} o
JOIN {{order_deductions}} d ON d.order_id = o.order_id
JOIN {{adjusted_order_revenue}} a ON a.order_id = o.order_id
JOIN order_header h ON h.order_id = o.order_id
JOIN {{standard_ledger}} l ON l.sample_id = o.sample_id
WHERE o.problem IS NULL AND NOT d.bad_fee AND l.order_id <> o.order_id
GROUP BY ALL
