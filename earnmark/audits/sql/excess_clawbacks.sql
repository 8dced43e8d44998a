WITH months AS (
    SELECT r.order_id, r.revenue_payment + r.revenue_refund AS net,
           l.sales_user_id, l.commission_from_revenue AS commission
    FROM {{monthly_order_revenue}} r
    LEFT JOIN {{monthly_standard_ledger}} l
      ON l.order_id = r.order_id AND l.period_start = r.period_start
), totals AS (
    SELECT order_id, min(sales_user_id) AS sales_user_id,
           coalesce(sum(commission) FILTER (net >= 0), 0)::DECIMAL(32, 16) AS earned,
           (-sum(commission) FILTER (net < 0))::DECIMAL(32, 16) AS clawed_back,
           sum(net) < 0 AS over_refunded, bool_or(net > 0 AND commission IS NULL) AS passed_over
    FROM months
    GROUP BY order_id
)
SELECT order_id, sales_user_id, earned, clawed_back,
       (clawed_back - greatest(earned, 0))::DECIMAL(32, 16) AS excess,
       CASE WHEN over_refunded THEN 'over_refunded'
            WHEN passed_over THEN 'repeat_sample'
            WHEN non_earning AND kit_amount = 0 THEN 'non_earning'
            ELSE 'deductions' END AS cause
FROM totals JOIN {{order_deductions}} d USING (order_id)
WHERE clawed_back > greatest(earned, 0)
