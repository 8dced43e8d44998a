SELECT * REPLACE (if(deleted_at < TIMESTAMP '2026-03-01', deleted_at, NULL) AS deleted_at)
FROM payments
WHERE received_at < TIMESTAMP '2026-03-01'
