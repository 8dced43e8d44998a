SELECT * EXCLUDE (period_start)
FROM {{monthly_standard_ledger}}
WHERE period_start = DATE '2026-02-01'
