SELECT l.channel, l.customer_id, count(*) AS ledger_rows,
       count(DISTINCT l.sales_user_id) AS rep_count,
       sum(if(l.channel = 'standard', a.revenue_payment + a.revenue_refund,
              coalesce(c.profit, 0)))::DECIMAL(22, 8) AS forgone_revenue,
       (forgone_revenue * 0.04)::DECIMAL(32, 16) AS forgone_commission
FROM {{both_ledgers}} l
LEFT JOIN {{adjusted_order_revenue}} a USING (order_id)
LEFT JOIN {{profit_cache_refresh}} c USING (barcode)
WHERE l.is_sandbox
GROUP BY l.channel, l.customer_id
