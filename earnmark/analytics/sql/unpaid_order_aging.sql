SELECT o.sales_user_id,
       CASE WHEN created_date::DATE >= DATE '2026-03-01' - 30 THEN '0-30'
            WHEN created_date::DATE >= DATE '2026-03-01' - 60 THEN '31-60'
            WHEN created_date::DATE >= DATE '2026-03-01' - 90 THEN '61-90'
            ELSE '91+' END AS age_band,
       count(*) AS unpaid_orders, count(*) - count(c.order_id) AS uncharged_orders,
       min(created_date) AS oldest_created
FROM order_header h
LEFT JOIN {{sole_owners}} o ON o.order_id = h.order_id
LEFT JOIN (SELECT DISTINCT order_id FROM charges) c ON c.order_id = h.order_id
WHERE created_date < TIMESTAMP '2026-03-01' AND lower(charge_method) <> 'partner'
  AND NOT EXISTS (FROM {{valued_payments}} p
                  WHERE p.order_id = h.order_id AND p.deleted_at IS NULL AND p.amount > 0
                    AND p.created_at < TIMESTAMP '2026-03-01')
GROUP BY ALL
