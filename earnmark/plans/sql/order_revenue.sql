SELECT order_id, revenue_payment, revenue_refund
FROM {{monthly_order_revenue}}
WHERE period_start = DATE '2026-02-01'
