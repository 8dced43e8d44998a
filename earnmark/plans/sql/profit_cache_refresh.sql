SELECT *
FROM {{known_profits}}
WHERE NOT fetched OR barcode IN (
    SELECT barcode FROM {{monthly_partner_sales}} WHERE period_start = DATE '2026-02-01')
