SELECT * EXCLUDE (period_start)
FROM {{monthly_roster}}
WHERE period_start = DATE '2026-02-01'
