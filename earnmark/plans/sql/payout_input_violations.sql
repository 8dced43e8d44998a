SELECT 'standard' AS channel, coalesce(o.problem, 'bad_fee') AS problem, order_id, sample_id,
       sales_user_id, NULL::BIGINT AS rule_seq
FROM {{standard_orders}} o
JOIN {{order_deductions}} d USING (order_id)
WHERE o.problem <> 'unowned' OR (o.problem IS NULL AND d.bad_fee)
UNION ALL
SELECT 'partner', problem, order_id, sample_id, sales_user_id, NULL
FROM {{partner_orders}}
WHERE problem IS NOT NULL
UNION ALL
SELECT 'rules', 'bad_rule', NULL, NULL, NULL, rule_seq
FROM split_rules
WHERE role_id IS NULL OR ratio IS NULL OR to_role_id IS NULL
