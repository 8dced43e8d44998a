WITH history AS (
    SELECT *, last_value(if(amount > 0, payment_id, NULL) IGNORE NULLS) OVER charge AS origin_id,
           max(if(amount > 0, created_at, NULL)) OVER charge AS origin_at,
           sum(amount) OVER charge AS balance
    FROM payments
    WHERE deleted_at IS NULL AND charge_id IS NOT NULL AND amount IS NOT NULL
      AND created_at IS NOT NULL
    WINDOW charge AS (PARTITION BY charge_id ORDER BY created_at, payment_id)
)
SELECT payment_id, charge_id, amount, origin_id AS origin_payment_id,
       (created_at::DATE - origin_at::DATE)::INT AS lag_days,
       date_trunc('month', created_at) <> date_trunc('month', origin_at) AS crosses_month,
       balance::DECIMAL(18, 2) AS balance_after
FROM history
WHERE amount < 0
