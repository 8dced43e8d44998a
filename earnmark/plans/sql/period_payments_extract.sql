SELECT payment_id, charge_id, amount, currency, order_id, created_at
FROM {{valued_payments}}
WHERE deleted_at IS NULL AND period_start = DATE '2026-02-01'
