WITH owners AS (
    SELECT period_start, sales_user_id, role_id, true AS standard FROM {{monthly_standard_orders}}
    UNION
    SELECT period_start, sales_user_id, role_id, false FROM {{monthly_partner_orders}}
)
SELECT o.period_start, s.user_id, s.role_id, s.user_name,
       if(s.role_id IN (0, 7, 13, 31), s.role_id, coalesce(t.first_role_id, 0)) AS senior_role_id,
       bool_or(standard) AS in_standard, bool_or(NOT standard) AS in_partner
FROM owners o
JOIN staff s ON s.user_id = o.sales_user_id
LEFT JOIN {{split_rule_terms}} t ON t.role_id = s.role_id AND t.customer_id IS NULL
WHERE o.role_id IS NOT NULL
GROUP BY ALL
