WITH counted AS (
    SELECT 'payments' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM payments
    UNION ALL BY NAME
    SELECT 'charges' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM charges
    UNION ALL BY NAME
    SELECT 'order_header' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM order_header
    UNION ALL BY NAME
    SELECT 'order_owner' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM order_owner
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_attributes' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM order_attributes
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM customers
    UNION ALL BY NAME
    SELECT 'samples' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM samples
    UNION ALL BY NAME
    SELECT 'staff' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM staff
    UNION ALL BY NAME
    SELECT 'split_rules' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM split_rules
    UNION ALL BY NAME
    SELECT 'exclusion_lists' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM exclusion_lists
    UNION ALL BY NAME
    SELECT 'profit_payloads' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
    FROM profit_payloads
)
SELECT table_name, column_name, row_count, null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE null_count)
