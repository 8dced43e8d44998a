SELECT * EXCLUDE (period_start)
FROM {{monthly_summaries}}
WHERE period_start = DATE '2026-02-01'
