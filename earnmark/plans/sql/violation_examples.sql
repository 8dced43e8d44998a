WITH examples AS (
    SELECT DISTINCT channel, problem,
           CASE problem WHEN 'missing_sample' THEN sample_id
                        WHEN 'bad_rule' THEN rule_seq ELSE order_id END AS offender_id,
           if(problem = 'missing_sample', NULL, sales_user_id) AS sales_user_id,
           count(*) OVER (PARTITION BY channel, problem) AS total_rows
    FROM {{payout_input_violations}}
)
SELECT channel, problem,
       (row_number() OVER (PARTITION BY channel, problem
                           ORDER BY offender_id, sales_user_id NULLS FIRST))::INT AS example_no,
       offender_id, sales_user_id, total_rows
FROM examples
QUALIFY example_no <= if(problem = 'missing_sample', 100, 50)
