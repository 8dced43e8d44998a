WITH ledger AS (
    SELECT 'standard' AS channel, * FROM {{standard_ledger}} s
    UNION ALL BY NAME
    SELECT 'partner' AS channel, * FROM {{partner_ledger}} p
), holders AS (
    SELECT 'standard' AS channel, new_sales_id, sales_id AS paid_role_id FROM {{standard_summary}} s
    UNION ALL
    SELECT 'partner', new_sales_id, sales_id FROM {{partner_summary}} p
), lines AS (
    SELECT sales_user_id AS new_sales_id, 'earned' AS line_kind,
           commission_from_revenue AS part, *
    FROM ledger
    UNION ALL
    SELECT sales_user_id, 'to_senior', -paid_to_senior, * FROM ledger
    UNION ALL
    SELECT sales_user_id, 'to_house', paid_to_senior - paid_total, * FROM ledger
    UNION ALL
    SELECT new_sales_id, 'received', paid_to_senior, ledger.*
    FROM ledger JOIN holders USING (channel, paid_role_id)
), totals AS (
    SELECT new_sales_id, channel, order_id, sales_user_id AS seller_id, line_kind,
           sample_id, customer_name, comment, sum(part)::DECIMAL(32, 16) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT new_sales_id, row_number() OVER so_far AS line_no, * EXCLUDE (new_sales_id),
       (sum(coalesce(amount, 0)) OVER so_far)::DECIMAL(32, 16) AS running_total
FROM totals
WHERE line_kind = 'earned' OR amount <> 0
WINDOW so_far AS (PARTITION BY new_sales_id ORDER BY channel, order_id, seller_id, line_kind)
