WITH explained AS (
    SELECT *, CASE WHEN patient_id IS NULL THEN 'null_patient'
                   WHEN customer_name IS NULL THEN 'null_name'
                   WHEN created_date IS NULL THEN 'null_date'
                   WHEN NOT failed AND bool_or(failed) OVER (
                       PARTITION BY sample_id, patient_id, customer_id, created_date::DATE)
                   THEN 'masked' END AS reason
    FROM {{both_ledgers}}
)
SELECT channel, sales_user_id, reason, count(*) AS ledger_rows,
       sum(coalesce(net, 0))::DECIMAL(22, 8) AS hidden_revenue
FROM explained
WHERE reason IS NOT NULL
GROUP BY ALL
