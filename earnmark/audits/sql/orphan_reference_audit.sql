WITH uses AS (
    SELECT 'payments.charge_id' AS link, charge_id AS id,
           charge_id NOT IN (SELECT charge_id FROM charges) AS unknown FROM payments
    UNION ALL
    SELECT 'charges.order_id', order_id,
           order_id NOT IN (SELECT order_id FROM order_header) FROM charges
    UNION ALL
    SELECT 'order_items.order_id', order_id,
           order_id NOT IN (SELECT order_id FROM order_header) FROM order_items
    UNION ALL
    SELECT 'order_attributes.order_id', order_id,
           order_id NOT IN (SELECT order_id FROM order_header) FROM order_attributes
    UNION ALL
    SELECT 'order_header.customer_id', customer_id,
           customer_id NOT IN (SELECT customer_id FROM customers) FROM order_header
    UNION ALL
    SELECT 'order_header.sample_id', sample_id,
           sample_id NOT IN (SELECT sample_id FROM samples) FROM order_header
    UNION ALL
    SELECT 'order_owner.sales_user_id', sales_user_id,
           sales_user_id NOT IN (SELECT user_id FROM staff) FROM order_owner
)
SELECT l.link, count(u.link) AS source_rows, count(u.link) - count(id) AS null_rows,
       count(id) FILTER (unknown) AS orphan_rows, count(DISTINCT id) FILTER (unknown) AS orphan_ids
FROM (VALUES ('payments.charge_id'), ('charges.order_id'), ('order_items.order_id'),
             ('order_attributes.order_id'), ('order_header.customer_id'),
             ('order_header.sample_id'), ('order_owner.sales_user_id')) AS l(link)
LEFT JOIN uses u ON u.link = l.link
GROUP BY l.link
