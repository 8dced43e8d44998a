SELECT *, revenue_payment + revenue_refund AS net
FROM {{monthly_ledgers}}
WHERE period_start = DATE '2026-02-01'
