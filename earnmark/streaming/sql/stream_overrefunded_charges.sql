SELECT charge_id, order_id, sum(greatest(amount, 0))::DECIMAL(18, 2) AS paid,
       sum(least(amount, 0))::DECIMAL(18, 2) AS refunded, sum(amount)::DECIMAL(18, 2) AS balance,
       count(*) FILTER (amount < 0) AS refund_count
FROM {{valued_payments}}
WHERE deleted_at IS NULL AND charge_id IS NOT NULL AND amount IS NOT NULL
GROUP BY charge_id, order_id
HAVING sum(amount) < 0
