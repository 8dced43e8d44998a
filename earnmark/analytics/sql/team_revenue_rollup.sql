SELECT c.ancestor_role_id AS role_id, count(DISTINCT c.role_id) AS team_roles,
       coalesce(sum(net) FILTER (l.role_id = c.ancestor_role_id), 0)::DECIMAL(22, 8) AS own_revenue,
       coalesce(sum(net), 0)::DECIMAL(22, 8) AS team_revenue,
       count(DISTINCT l.customer_id) AS team_customers
FROM {{senior_chain_closure}} c
LEFT JOIN {{both_ledgers}} l ON l.role_id = c.role_id AND NOT l.is_sandbox
GROUP BY c.ancestor_role_id
