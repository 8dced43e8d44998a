SELECT order_id, barcode, profit, coalesce(failed, false) AS failed,
       CASE fetched WHEN true THEN 'service' WHEN false THEN 'cache' ELSE 'none' END AS profit_source
FROM {{partner_channel_orders}} o
LEFT JOIN {{known_profits}} p USING (barcode)
