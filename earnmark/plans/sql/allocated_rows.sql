-- Commission and shares for a relation "earning" that has the columns plus, minus and remark.
WITH termed AS (
    SELECT e.*, if(is_sandbox, 0, plus + minus) * 0.04 AS earned,
           coalesce(c.total_ratio, g.total_ratio, 0) * 0.01 AS given,
           coalesce(c.senior_ratio, g.senior_ratio, 0) * 0.01 AS passed,
           if(c.role_id IS NULL, g.paid_role_id, c.paid_role_id) AS senior
    FROM earning e
    LEFT JOIN {{split_rule_terms}} c ON c.role_id = e.role_id AND c.customer_id = e.customer_id
    LEFT JOIN {{split_rule_terms}} g ON g.role_id = e.role_id AND g.customer_id IS NULL
)
SELECT * EXCLUDE (plus, minus, remark, earned, given, passed, senior),
       if(is_sandbox, 0, plus)::DECIMAL(22, 8) AS revenue_payment,
       if(is_sandbox, 0, minus)::DECIMAL(22, 8) AS revenue_refund,
       earned::DECIMAL(32, 16) AS commission_from_revenue,
       (earned * given)::DECIMAL(32, 16) AS paid_total,
       (earned * passed)::DECIMAL(32, 16) AS paid_to_senior,
       (earned * (1 - given))::DECIMAL(32, 16) AS commission_final,
       CASE WHEN is_sandbox THEN 0 WHEN earned IS NOT NULL THEN senior END AS paid_role_id,
       if(is_sandbox, 'sandbox customer - commission forced to $0', remark) AS comment
FROM termed
