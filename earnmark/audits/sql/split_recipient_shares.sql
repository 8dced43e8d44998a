WITH ledger AS MATERIALIZED {{both_ledgers}},
rules AS {{complete_rules}},
promises AS (
    SELECT l.channel, r.to_role_id,
           sum(l.commission_from_revenue * r.ratio * 0.01)::DECIMAL(32, 16) AS promised
    FROM ledger l
    LEFT JOIN (SELECT DISTINCT role_id, customer_id FROM rules) own
           ON own.role_id = l.role_id AND own.customer_id = l.customer_id
    JOIN rules r ON r.role_id = l.role_id AND r.customer_id IS NOT DISTINCT FROM own.customer_id
    WHERE NOT l.is_sandbox AND l.commission_from_revenue IS NOT NULL AND r.to_role_id <> 0
    GROUP BY ALL
), credits AS (
    SELECT channel, paid_role_id AS to_role_id, sum(paid_to_senior) AS credit FROM ledger GROUP BY ALL
)
SELECT channel, to_role_id, promised, coalesce(credit, 0)::DECIMAL(32, 16) AS credited,
       (credited - promised)::DECIMAL(32, 16) AS difference
FROM promises
LEFT JOIN credits USING (channel, to_role_id)
