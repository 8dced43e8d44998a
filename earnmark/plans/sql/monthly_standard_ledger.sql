WITH earning AS (
    SELECT o.* EXCLUDE (problem), a.revenue_payment AS plus, a.revenue_refund AS minus,
           d.comment AS remark
    FROM {{monthly_standard_orders}} o
    JOIN {{order_deductions}} d ON d.order_id = o.order_id
    JOIN {{monthly_adjusted_revenue}} a
      ON a.order_id = o.order_id AND a.period_start = o.period_start
    WHERE o.problem IS NULL AND NOT d.bad_fee
    QUALIFY row_number() OVER (
        PARTITION BY o.period_start, o.sample_id ORDER BY o.order_id, o.sales_user_id) = 1
)
SELECT * FROM {{allocated_rows}}
