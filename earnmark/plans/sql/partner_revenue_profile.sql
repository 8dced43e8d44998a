SELECT count(*) AS order_rows, count(*) FILTER (profit IS NULL) AS null_revenue,
       count(*) FILTER (profit <> 0) AS nonzero_revenue,
       count(*) FILTER (profit > 0 OR profit IS NULL) AS nonzero_payment,
       count(*) FILTER (profit < 0 OR profit IS NULL) AS nonzero_refund
FROM {{partner_orders}} o
LEFT JOIN {{profit_cache_refresh}} c USING (barcode)
