SELECT barcode, count(*) AS order_count, count(DISTINCT sample_id) AS sample_count,
       min(order_id) AS first_order_id, c.profit AS cached_profit,
       (c.profit * (count(*) - 1))::DECIMAL(22, 8) AS excess_revenue
FROM {{partner_channel_orders}} o
LEFT JOIN {{profit_cache_import}} c USING (barcode)
WHERE barcode <> ''
GROUP BY barcode, c.profit
HAVING count(*) > 1
