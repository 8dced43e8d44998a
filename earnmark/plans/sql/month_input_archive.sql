WITH paid AS {{period_payments_extract}},
standard AS MATERIALIZED {{standard_orders}},
partner AS MATERIALIZED {{partner_orders}},
orders AS (
    SELECT order_id, customer_id FROM standard UNION SELECT order_id, customer_id FROM partner
), owners AS (
    SELECT order_ref, sales_user_id
    FROM {{loose_owners}}
    WHERE order_ref IN (SELECT order_id::VARCHAR FROM standard)
       OR order_id IN (SELECT order_id FROM partner)
), kept (table_name, row_key) AS (
    SELECT 'order_owner', order_ref FROM owners
    UNION ALL SELECT 'payments', payment_id::VARCHAR FROM paid
    UNION ALL SELECT 'charges', charge_id::VARCHAR FROM charges SEMI JOIN paid USING (charge_id)
    UNION ALL SELECT 'order_header', order_id::VARCHAR FROM orders
    UNION ALL SELECT 'customers', customer_id::VARCHAR
    FROM customers SEMI JOIN orders USING (customer_id)
    UNION ALL SELECT 'staff', user_id::VARCHAR
    FROM staff SEMI JOIN owners ON sales_user_id = user_id
    UNION ALL SELECT 'samples', sample_id::VARCHAR FROM samples SEMI JOIN standard USING (sample_id)
    UNION ALL SELECT 'order_items', order_id::VARCHAR
    FROM order_items SEMI JOIN standard USING (order_id)
    UNION ALL SELECT 'order_attributes', row_seq::VARCHAR
    FROM order_attributes SEMI JOIN standard USING (order_id)
    WHERE lower(attr_key) IN ('consultationfee', 'conciergefee')
    UNION ALL SELECT 'profit_payloads', payload_id::VARCHAR
    FROM profit_payloads
    WHERE origin = 'cache' OR origin = 'service' AND barcode IN (SELECT barcode FROM partner)
    UNION ALL SELECT 'split_rules', rule_seq::VARCHAR FROM split_rules
    UNION ALL SELECT 'exclusion_lists', list_name FROM exclusion_lists
)
SELECT table_name, row_key, count(*) AS row_count FROM kept GROUP BY ALL
