WITH summaries AS MATERIALIZED {{both_summaries}},
pending AS (
    SELECT sales_user_id, count(DISTINCT order_id) AS orders
    FROM {{partner_ledger}}
    WHERE failed AND NOT is_sandbox
    GROUP BY sales_user_id
)
SELECT p.new_sales_id, p.sales_id, p.sales_name,
       (p.revenue + coalesce(s.revenue, 0))::DECIMAL(18, 2) AS total_revenue,
       coalesce(s.commission_final, 0) AS standard_final, p.commission_final AS partner_final,
       (standard_final + partner_final)::DECIMAL(18, 2) AS total_final,
       coalesce(w.orders, 0) AS pending_orders
FROM summaries p
LEFT JOIN summaries s ON s.new_sales_id = p.new_sales_id AND s.channel = 'standard'
LEFT JOIN pending w ON w.sales_user_id = p.new_sales_id
WHERE p.channel = 'partner'
