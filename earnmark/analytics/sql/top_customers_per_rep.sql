WITH accounts AS (
    SELECT sales_user_id, customer_id, sum(net)::DECIMAL(22, 8) AS revenue,
           sum(commission_final)::DECIMAL(32, 16) AS commission_final
    FROM {{both_ledgers}}
    WHERE NOT is_sandbox AND net IS NOT NULL
    GROUP BY ALL
    HAVING sum(net) > 0
)
SELECT sales_user_id,
       (row_number() OVER (PARTITION BY sales_user_id ORDER BY revenue DESC, customer_id))::INT
           AS place,
       customer_id, revenue, commission_final,
       revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY sales_user_id))::DOUBLE AS revenue_share
FROM accounts
QUALIFY place <= 5
