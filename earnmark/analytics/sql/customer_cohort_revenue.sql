WITH members AS (
    SELECT customer_id, date_trunc('month', min(created_date))::DATE AS cohort_start,
           count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM order_header
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL AND customer_id NOT IN (
        SELECT listed_id FROM {{exclusion_ids}} WHERE list_name = 'sandbox_customer')
    GROUP BY customer_id
)
SELECT cohort_start, date_diff('month', cohort_start, p.period_start)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS paying_customers,
       coalesce(sum(usd), 0)::DECIMAL(22, 8) AS net_revenue
FROM {{valued_payments}} p
JOIN order_header USING (order_id)
JOIN members USING (customer_id)
WHERE p.deleted_at IS NULL AND p.created_at IS NOT NULL
GROUP BY ALL
