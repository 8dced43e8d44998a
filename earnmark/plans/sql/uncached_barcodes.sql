SELECT barcode, count(*) AS order_count
FROM {{monthly_partner_sales}}
WHERE period_start = DATE '2026-02-01' AND barcode IS NOT NULL
  AND barcode NOT IN (SELECT barcode FROM {{profit_cache_import}})
GROUP BY barcode
