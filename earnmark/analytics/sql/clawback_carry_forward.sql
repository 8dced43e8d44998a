WITH RECURSIVE totals AS MATERIALIZED (
    SELECT period_start, new_sales_id, sum(commission_final)::DECIMAL(18, 2) AS total_final,
           row_number() OVER (PARTITION BY new_sales_id ORDER BY period_start) AS n
    FROM {{payout_backfill}}
    GROUP BY period_start, new_sales_id
), settled AS (
    SELECT *, 0::DECIMAL(18, 2) AS owed_before FROM totals WHERE n = 1
    UNION ALL
    SELECT t.*, greatest(s.owed_before - s.total_final, 0)::DECIMAL(18, 2)
    FROM settled s
    JOIN totals t ON t.new_sales_id = s.new_sales_id AND t.n = s.n + 1
)
SELECT period_start, new_sales_id, total_final, owed_before,
       greatest(total_final - owed_before, 0)::DECIMAL(18, 2) AS payable,
       greatest(owed_before - total_final, 0)::DECIMAL(18, 2) AS owed_after
FROM settled
