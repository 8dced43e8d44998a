SELECT * FROM {{monthly_order_revenue}}
