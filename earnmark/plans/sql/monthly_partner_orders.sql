SELECT h.period_start, h.order_id, h.sample_id, h.patient_id, h.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, h.created_date, h.barcode,
       o.sales_user_id, s.role_id, x.listed_id IS NOT NULL AS is_sandbox,
       CASE WHEN o.sales_user_id IS NULL THEN 'unowned'
            WHEN o.sales_user_id < 0 THEN 'placeholder_owner'
            WHEN s.role_id IS NULL THEN 'unresolved_role'
            WHEN h.customer_id IS NULL THEN 'null_customer' END AS problem
FROM {{monthly_partner_sales}} h
LEFT JOIN {{loose_owners}} o ON o.order_id = h.order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN staff s ON s.user_id = o.sales_user_id AND lower(s.role) = 'sales'
LEFT JOIN {{exclusion_ids}} x ON x.list_name = 'sandbox_customer' AND x.listed_id = h.customer_id
