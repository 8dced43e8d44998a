WITH RECURSIVE seniors AS (
    SELECT role_id, first_role_id AS senior
    FROM {{split_rule_terms}}
    WHERE customer_id IS NULL AND first_role_id IS NOT NULL AND role_id NOT IN (0, 7, 13, 31)
), walk AS (
    SELECT DISTINCT role_id, role_id AS ancestor_role_id, 0 AS depth, [role_id] AS visited
    FROM staff
    WHERE lower(role) = 'sales' AND role_id IS NOT NULL
    UNION ALL
    SELECT w.role_id, s.senior, w.depth + 1, list_append(w.visited, s.senior)
    FROM walk w
    JOIN seniors s ON s.role_id = w.ancestor_role_id
    WHERE NOT list_contains(w.visited, s.senior)
), ended AS (
    SELECT *, arg_max(ancestor_role_id, depth) OVER (PARTITION BY role_id) AS last_role FROM walk
)
SELECT role_id, ancestor_role_id, depth,
       CASE WHEN last_role IN (0, 7, 13, 31) THEN 'top'
            WHEN last_role IN (SELECT role_id FROM seniors) THEN 'cycle'
            ELSE 'open' END AS chain_end
FROM ended
