SELECT role_id, customer_id, sum(ratio)::DECIMAL(18, 2) AS total_ratio,
       coalesce(sum(ratio) FILTER (to_role_id <> 0), 0)::DECIMAL(18, 2) AS senior_ratio,
       last(to_role_id ORDER BY rule_seq) FILTER (to_role_id <> 0) AS paid_role_id,
       first(to_role_id ORDER BY rule_seq) FILTER (to_role_id <> 0) AS first_role_id
FROM {{complete_rules}}
GROUP BY role_id, customer_id
