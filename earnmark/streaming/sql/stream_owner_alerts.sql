SELECT h.order_id, count(o.order_id) AS owner_rows,
       CASE WHEN count(o.sales_user_id) < count(*) THEN 'unowned'
            WHEN min(o.sales_user_id) < 0 THEN 'placeholder_owner'
            WHEN count(s.role_id) < count(*) THEN 'unresolved_role' END AS problem
FROM {{partner_channel_orders}} h
LEFT JOIN {{loose_owners}} o ON o.order_id = h.order_id
LEFT JOIN staff s ON s.user_id = o.sales_user_id AND lower(s.role) = 'sales'
GROUP BY h.order_id
HAVING problem IS NOT NULL
