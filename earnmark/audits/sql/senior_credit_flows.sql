WITH roster AS MATERIALIZED {{rep_roster}},
flows AS (
    SELECT channel, sales_user_id, paid_role_id, count(*) AS ledger_rows,
           sum(paid_to_senior)::DECIMAL(32, 16) AS credit
    FROM {{both_ledgers}}
    WHERE paid_role_id <> 0
    GROUP BY ALL
)
SELECT f.*,
       (SELECT count(*) FROM roster r
        WHERE r.role_id = f.paid_role_id AND (r.in_standard OR f.channel = 'partner')) AS recipients,
       f.paid_role_id IS NOT DISTINCT FROM g.senior_role_id AS is_shown_senior
FROM flows f
LEFT JOIN roster g ON g.user_id = f.sales_user_id
