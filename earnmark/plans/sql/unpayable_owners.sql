SELECT o.sales_user_id, o.channel,
       CASE WHEN o.sales_user_id IS NULL THEN 'unowned'
            WHEN o.sales_user_id < 0 THEN 'placeholder_owner'
            ELSE 'unresolved_role' END AS problem,
       count(*) AS order_count, min(o.order_id) AS first_order_id, s.user_name, s.role
FROM (SELECT 'standard' AS channel, order_id, sales_user_id, role_id FROM {{standard_orders}}
      UNION
      SELECT 'partner', order_id, sales_user_id, role_id FROM {{partner_orders}}) o
LEFT JOIN staff s ON s.user_id = o.sales_user_id
WHERE o.role_id IS NULL OR o.sales_user_id < 0
GROUP BY ALL
