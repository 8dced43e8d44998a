SELECT r.period_start, h.order_id, h.sample_id, h.patient_id, h.customer_id,
       coalesce(c.first_name || ' ' || c.last_name, 'Direct Order') AS customer_name,
       h.created_date, o.sales_user_id, s.role_id, x.listed_id IS NOT NULL AS is_sandbox,
       CASE WHEN h.sample_id NOT IN (SELECT sample_id FROM samples) THEN 'missing_sample'
            WHEN o.sales_user_id IS NULL THEN 'unowned'
            WHEN o.sales_user_id < 0 THEN 'placeholder_owner'
            WHEN s.role_id IS NULL THEN 'unresolved_role'
            WHEN h.customer_id IS NULL THEN 'null_customer' END AS problem
FROM order_header h
JOIN {{monthly_order_revenue}} r ON r.order_id = h.order_id
LEFT JOIN order_owner o ON o.order_ref = h.order_id::VARCHAR
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN staff s ON s.user_id = o.sales_user_id AND lower(s.role) = 'sales'
LEFT JOIN {{exclusion_ids}} x ON x.list_name = 'sandbox_customer' AND x.listed_id = h.customer_id
WHERE lower(h.charge_method) <> 'partner' AND h.sample_id IS NOT NULL
  AND h.sample_id NOT IN (SELECT listed_id FROM {{exclusion_ids}} WHERE list_name = 'standard_sample')
