WITH terms AS {{split_rule_terms}},
governed AS (
    SELECT l.role_id, own.customer_id, l.period_start, l.paid_total
    FROM {{monthly_ledgers}} l
    LEFT JOIN terms own ON own.role_id = l.role_id AND own.customer_id = l.customer_id
    WHERE NOT l.is_sandbox
)
SELECT t.role_id, t.customer_id, t.total_ratio, count(g.role_id) AS ledger_rows,
       coalesce(sum(g.paid_total), 0)::DECIMAL(32, 16) AS paid_total,
       max(g.period_start) AS last_used
FROM terms t
LEFT JOIN governed g ON g.role_id = t.role_id AND g.customer_id IS NOT DISTINCT FROM t.customer_id
GROUP BY ALL
