SELECT sample_id, order_id, sales_user_id, revenue_payment, revenue_refund,
       commission_from_revenue, paid_to_senior, paid_role_id, commission_final
FROM {{standard_ledger}}
