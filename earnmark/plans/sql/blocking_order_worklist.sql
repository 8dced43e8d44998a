WITH claims AS (
    SELECT 'standard' AS channel, order_id, sales_user_id, role_id FROM {{standard_orders}} s
    UNION ALL
    SELECT 'partner', order_id, sales_user_id, role_id FROM {{partner_orders}} p
), owners AS (
    SELECT channel, order_id,
           list_sort(list_distinct(list(sales_user_id))) AS users,
           bool_or(sales_user_id IS NULL) AS unowned,
           bool_or(sales_user_id < 0) AS placeholder,
           bool_or(sales_user_id >= 0 AND role_id IS NULL) AS unresolved
    FROM claims
    GROUP BY channel, order_id
), blocking AS (
    SELECT channel, order_id, bool_or(stops_run) AS stops_run
    FROM {{payout_input_violations}} v
    JOIN {{payout_release_gate}} g USING (channel, problem)
    GROUP BY channel, order_id
)
SELECT channel, order_id, sample_id, barcode, customer_id, created_date,
       coalesce(array_to_string(users, ','), '') AS owner_ids,
       concat_ws(',',
           if(channel = 'standard' AND sample_id NOT IN (FROM samples), 'missing_sample', NULL),
           if(channel = 'partner' AND unowned, 'unowned', NULL),
           if(placeholder, 'placeholder_owner', NULL),
           if(unresolved, 'unresolved_role', NULL),
           if(channel = 'standard' AND bad_fee, 'bad_fee', NULL),
           if(customer_id IS NULL, 'null_customer', NULL)) AS faults,
       stops_run
FROM blocking
JOIN owners USING (channel, order_id)
JOIN order_header USING (order_id)
JOIN {{order_deductions}} d USING (order_id)
