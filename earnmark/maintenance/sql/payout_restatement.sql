SELECT new_sales_id,
       coalesce(a.revenue, 0) AS closed_revenue, coalesce(b.revenue, 0) AS current_revenue,
       coalesce(a.commission_final, 0) AS closed_final,
       coalesce(b.commission_final, 0) AS current_final,
       (current_final - closed_final)::DECIMAL(18, 2) AS adjustment
FROM {{standard_summary with current_payments=closed_payments}} a
FULL JOIN {{standard_summary}} b USING (new_sales_id)
