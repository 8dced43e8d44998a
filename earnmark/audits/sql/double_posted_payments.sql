WITH compared AS (
    SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
           coalesce(created_at <= lag(created_at) OVER alike + INTERVAL 10 MINUTE, false) AS flagged
    FROM payments
    WHERE deleted_at IS NULL AND charge_id IS NOT NULL AND created_at IS NOT NULL AND amount <> 0
    WINDOW alike AS (PARTITION BY charge_id, amount ORDER BY created_at, payment_id)
)
SELECT payment_id, charge_id, amount, created_at, previous_payment_id,
       last_value(if(flagged, NULL, payment_id) IGNORE NULLS) OVER (
           PARTITION BY charge_id, amount ORDER BY created_at, payment_id) AS original_payment_id
FROM compared
QUALIFY flagged
