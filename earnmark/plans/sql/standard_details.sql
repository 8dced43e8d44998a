SELECT sample_id, patient_id, customer_id, customer_name,
       strftime(created_date, '%m/%d/%Y') AS order_time, role_id AS sales_id, revenue_payment,
       revenue_refund, commission_from_revenue, commission_final, comment
FROM {{standard_ledger}}
WHERE patient_id IS NOT NULL AND created_date IS NOT NULL
