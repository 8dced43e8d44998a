SELECT *, (gross_payments + refunds - product_deducted - fees_deducted
           - sandbox_removed)::DECIMAL(22, 8) AS revenue
FROM (
    SELECT l.sales_user_id, count(*) AS order_count,
           sum(r.revenue_payment)::DECIMAL(22, 8) AS gross_payments,
           sum(r.revenue_refund)::DECIMAL(22, 8) AS refunds,
           sum(a.product_deducted)::DECIMAL(22, 8) AS product_deducted,
           sum(a.fees_deducted)::DECIMAL(22, 8) AS fees_deducted,
           sum(if(l.is_sandbox, a.revenue_payment + a.revenue_refund, 0))::DECIMAL(22, 8)
               AS sandbox_removed
    FROM {{standard_ledger}} l
    JOIN {{order_revenue}} r USING (order_id)
    JOIN {{adjusted_order_revenue}} a USING (order_id)
    GROUP BY l.sales_user_id
)
