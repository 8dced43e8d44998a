WITH totals AS MATERIALIZED (
    SELECT period_start, new_sales_id, sum(commission_final)::DECIMAL(18, 2) AS total_final
    FROM {{payout_backfill}}
    GROUP BY ALL
)
SELECT t.*, p.total_final AS previous_final,
       (t.total_final - p.total_final)::DECIMAL(18, 2) AS final_change,
       (SELECT sum(y.total_final) FROM totals y
        WHERE y.new_sales_id = t.new_sales_id
          AND y.period_start BETWEEN date_trunc('year', t.period_start) AND t.period_start
       )::DECIMAL(18, 2) AS year_to_date,
       (SELECT 1 + count(*) FROM totals o
        WHERE o.period_start = t.period_start AND o.total_final > t.total_final)::INT AS payout_rank
FROM totals t
LEFT JOIN totals p
       ON p.new_sales_id = t.new_sales_id AND p.period_start = t.period_start - INTERVAL 1 MONTH
