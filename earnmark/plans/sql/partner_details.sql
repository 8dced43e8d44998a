SELECT sample_id, patient_id, customer_id, customer_name,
       strftime(created_date, '%m/%d/%Y') AS order_time,
       first(role_id ORDER BY order_id, sales_user_id) AS sales_id,
       if(bool_or(failed), NULL, sum(coalesce(revenue_payment, 0)))::DECIMAL(22, 8)
           AS revenue_payment,
       if(bool_or(failed), NULL, sum(coalesce(revenue_refund, 0)))::DECIMAL(22, 8)
           AS revenue_refund,
       if(bool_or(failed), NULL, sum(coalesce(commission_from_revenue, 0)))::DECIMAL(32, 16)
           AS commission_from_revenue,
       if(bool_or(failed), NULL, sum(coalesce(commission_final, 0)))::DECIMAL(32, 16)
           AS commission_final,
       first(comment ORDER BY order_id, sales_user_id) AS comment
FROM {{partner_ledger}}
WHERE patient_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
