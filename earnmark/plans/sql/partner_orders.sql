SELECT * EXCLUDE (period_start)
FROM {{monthly_partner_orders}}
WHERE period_start = DATE '2026-02-01'
