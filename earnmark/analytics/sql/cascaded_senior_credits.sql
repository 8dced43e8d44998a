WITH RECURSIVE terms AS (
    SELECT role_id, paid_role_id, total_ratio::DOUBLE / 100 AS given,
           senior_ratio::DOUBLE / 100 AS passed
    FROM {{split_rule_terms}}
    WHERE customer_id IS NULL
), direct AS MATERIALIZED (
    SELECT paid_role_id AS role_id, sum(paid_to_senior)::DOUBLE AS amount
    FROM {{both_ledgers}}
    WHERE paid_role_id <> 0
    GROUP BY paid_role_id
), receipts AS (
    SELECT role_id, amount, []::BIGINT[] AS visited FROM direct
    UNION ALL
    SELECT t.paid_role_id, r.amount * t.passed, list_append(r.visited, r.role_id)
    FROM receipts r
    JOIN terms t ON t.role_id = r.role_id
    WHERE t.paid_role_id IS NOT NULL AND NOT list_contains(r.visited, r.role_id)
)
SELECT r.role_id, sum(if(len(visited) = 0, amount, 0)) AS direct_credit,
       sum(amount * (1 - coalesce(given, 0))) AS kept_credit,
       sum(amount * coalesce(given - passed, 0)) AS house_share
FROM receipts r
LEFT JOIN terms t ON t.role_id = r.role_id AND NOT list_contains(r.visited, r.role_id)
GROUP BY r.role_id
