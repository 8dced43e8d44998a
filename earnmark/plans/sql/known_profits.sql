-- The cache as it would stand after every partner barcode had been looked up.
WITH filed AS {{profit_cache_import}}
SELECT barcode, profit, failed, false AS fetched, 0 AS calls FROM filed
UNION ALL
SELECT barcode, profit, failed, true, calls
FROM {{profit_lookup}}
WHERE barcode NOT IN (SELECT barcode FROM filed)
