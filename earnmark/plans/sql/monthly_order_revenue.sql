SELECT period_start, order_id, count(*) AS payment_count,
       coalesce(sum(usd) FILTER (usd > 0), 0)::DECIMAL(22, 8) AS revenue_payment,
       coalesce(sum(usd) FILTER (usd < 0), 0)::DECIMAL(22, 8) AS revenue_refund
FROM {{valued_payments}}
WHERE deleted_at IS NULL AND created_at IS NOT NULL AND order_id IS NOT NULL
GROUP BY period_start, order_id
