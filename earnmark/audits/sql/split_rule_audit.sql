WITH tested AS (
    SELECT rule_seq, role_id, customer_id,
           NOT (ratio > 0 AND ratio <= 100) AS bad_ratio,
           sum(ratio) OVER terms > 100 AS over_100,
           row_number() OVER (
               PARTITION BY role_id, customer_id, ratio, to_role_id ORDER BY rule_seq) > 1 AS repeated,
           to_role_id <> 0 AND to_role_id = role_id AS self_recipient,
           to_role_id <> 0 AND NOT EXISTS (
               FROM staff s WHERE s.role_id = r.to_role_id AND lower(s.role) = 'sales'
           ) AS unknown_recipient,
           customer_id IS NOT NULL
               AND customer_id NOT IN (SELECT customer_id FROM customers) AS unknown_customer,
           to_role_id <> 0 AND to_role_id <> arg_max(nullif(to_role_id, 0), rule_seq) OVER terms
               AS diverted
    FROM {{complete_rules}} r
    WINDOW terms AS (PARTITION BY role_id, customer_id)
)
SELECT rule_seq, finding, role_id, customer_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (rule_seq, role_id, customer_id))
      INTO NAME finding VALUE applies)
WHERE applies
UNION ALL
SELECT rule_seq, 'incomplete', role_id, customer_id
FROM split_rules
WHERE role_id IS NULL OR ratio IS NULL OR to_role_id IS NULL
