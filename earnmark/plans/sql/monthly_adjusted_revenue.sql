WITH first_step AS (
    SELECT *, revenue_payment + revenue_refund AS net,
           net > 0 AND kit_amount = 0 AND non_earning AS wiped,
           CASE WHEN wiped THEN net WHEN net > 0 THEN kit_amount ELSE 0 END AS product
    FROM {{monthly_order_revenue}} r
    JOIN {{order_deductions}} d USING (order_id)
), second_step AS (
    SELECT *, if(net - product > 0, markup + consultation_fee + concierge_fee, 0) AS fees
    FROM first_step
)
SELECT period_start, order_id,
       if(wiped, 0, revenue_payment - product - fees)::DECIMAL(22, 8) AS revenue_payment,
       if(wiped, 0, revenue_refund)::DECIMAL(22, 8) AS revenue_refund,
       product::DECIMAL(22, 8) AS product_deducted, fees::DECIMAL(22, 8) AS fees_deducted
FROM second_step
