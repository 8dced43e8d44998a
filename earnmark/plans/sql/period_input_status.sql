WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS period_start FROM payments
    UNION
    SELECT date_trunc('month', created_date)::DATE FROM order_header
), billing AS (
    SELECT period_start, count(*) AS payment_count, count(DISTINCT order_id) AS order_count
    FROM {{valued_payments}}
    WHERE deleted_at IS NULL
    GROUP BY period_start
), partner AS (
    SELECT period_start, count(*) AS sale_count FROM {{monthly_partner_sales}} GROUP BY period_start
)
SELECT period_start, coalesce(payment_count, 0) AS live_payments,
       coalesce(order_count, 0) AS paid_orders, coalesce(sale_count, 0) AS partner_order_count,
       CASE 0 WHEN live_payments THEN 'no_payments' WHEN paid_orders THEN 'no_valid_order'
              WHEN partner_order_count THEN 'no_partner_orders' ELSE 'ready' END AS status
FROM months
LEFT JOIN billing USING (period_start)
LEFT JOIN partner USING (period_start)
WHERE period_start IS NOT NULL
