SELECT * EXCLUDE (period_start)
FROM {{monthly_adjusted_revenue}}
WHERE period_start = DATE '2026-02-01'
