WITH tally AS (
    SELECT c.check_no, c.channel, c.problem, count(v.problem) AS violations
    FROM (VALUES (1, 'standard', 'missing_sample'), (2, 'partner', 'unowned'),
                 (3, 'standard', 'placeholder_owner'), (4, 'standard', 'unresolved_role'),
                 (5, 'rules', 'bad_rule'), (6, 'standard', 'bad_fee'),
                 (7, 'standard', 'null_customer'), (8, 'partner', 'placeholder_owner'),
                 (9, 'partner', 'unresolved_role'), (10, 'partner', 'null_customer')
         ) AS c(check_no, channel, problem)
    LEFT JOIN {{payout_input_violations}} v ON v.channel = c.channel AND v.problem = c.problem
    GROUP BY ALL
)
SELECT *, violations > 0 AND violations = sum(violations) OVER (ORDER BY check_no) AS stops_run,
       sum(violations) OVER () = 0 AS may_publish
FROM tally
