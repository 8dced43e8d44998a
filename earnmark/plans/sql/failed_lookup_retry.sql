WITH filed AS {{profit_cache_import}},
asked AS (SELECT barcode FROM filed WHERE failed)
SELECT barcode, profit, failed, 'untouched' AS outcome, 0 AS calls FROM filed WHERE NOT failed
UNION ALL
SELECT barcode, profit, failed, if(failed, 'still_failed', 'recovered'), calls
FROM {{lookup_outcomes}}
