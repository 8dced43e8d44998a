WITH taken AS (
    SELECT period_start, order_id,
           fees_deducted + if(kit_amount <> 0, product_deducted, 0) AS deduction
    FROM {{monthly_adjusted_revenue}} a
    JOIN {{order_deductions}} d USING (order_id)
)
SELECT order_id, count(*) AS month_count, min(period_start) AS first_period,
       max(period_start) AS last_period, sum(deduction)::DECIMAL(22, 8) AS total_deducted,
       (sum(deduction) - max(deduction))::DECIMAL(22, 8) AS excess_deducted
FROM taken
WHERE deduction > 0
GROUP BY order_id
HAVING count(*) > 1
