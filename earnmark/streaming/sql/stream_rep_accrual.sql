WITH listed AS {{exclusion_ids}}
SELECT period_start, sales_user_id, count(*) AS payment_count,
       coalesce(sum(usd), 0)::DECIMAL(22, 8) AS revenue, (revenue * 0.04)::DECIMAL(32, 16) AS accrued
FROM {{valued_payments}} p
JOIN order_header h USING (order_id)
JOIN {{sole_owners}} o USING (order_id)
WHERE deleted_at IS NULL AND created_at IS NOT NULL AND lower(charge_method) <> 'partner'
  AND sample_id IS NOT NULL
  AND NOT EXISTS (FROM listed WHERE list_name = 'standard_sample' AND listed_id = h.sample_id)
  AND NOT EXISTS (FROM listed WHERE list_name = 'sandbox_customer' AND listed_id = h.customer_id)
GROUP BY period_start, sales_user_id
