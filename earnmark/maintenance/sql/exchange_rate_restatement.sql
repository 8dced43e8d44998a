SELECT new_sales_id, a.revenue AS provisional_revenue, b.revenue AS settled_revenue,
       a.commission_final AS provisional_final, b.commission_final AS settled_final,
       (settled_final - provisional_final)::DECIMAL(18, 2) AS adjustment
FROM {{standard_summary with exchange_rates=provisional_rates}} a
JOIN {{standard_summary}} b USING (new_sales_id)
