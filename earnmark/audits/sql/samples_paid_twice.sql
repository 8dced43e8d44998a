WITH earned AS (
    SELECT *, min(order_id) OVER (PARTITION BY sample_id) AS first_order_id
    FROM {{monthly_ledgers}}
    WHERE commission_from_revenue > 0
)
SELECT sample_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT period_start) AS month_count, count(DISTINCT channel) AS channel_count,
       count(DISTINCT sales_user_id) AS rep_count, first_order_id,
       sum(commission_from_revenue)::DECIMAL(32, 16) AS total_commission,
       sum(if(order_id = first_order_id, 0, commission_from_revenue))::DECIMAL(32, 16)
           AS excess_commission
FROM earned
GROUP BY sample_id, first_order_id
HAVING order_count > 1
