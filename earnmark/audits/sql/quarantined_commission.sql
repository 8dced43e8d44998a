WITH worth AS (
    SELECT 'standard' AS channel, order_id, revenue_payment + revenue_refund AS net
    FROM {{standard_orders}} o
    JOIN {{adjusted_order_revenue}} a USING (order_id)
    WHERE NOT is_sandbox
    UNION
    SELECT 'partner', order_id, profit
    FROM {{partner_orders}} o
    JOIN {{profit_cache_refresh}} c USING (barcode)
    WHERE NOT is_sandbox
), sound AS (
    SELECT 'standard' AS channel, order_id, sales_user_id FROM {{standard_orders}} o
    WHERE sales_user_id IS NOT NULL
    UNION
    SELECT 'partner', order_id, sales_user_id FROM {{partner_orders}} o
    EXCEPT
    SELECT channel, order_id, sales_user_id FROM {{payout_input_violations}} v
)
SELECT channel, problem, count(*) AS order_count,
       coalesce(sum(net), 0)::DECIMAL(22, 8) AS revenue_at_stake,
       (revenue_at_stake * 0.04)::DECIMAL(32, 16) AS commission_at_stake
FROM (SELECT DISTINCT channel, problem, order_id FROM {{payout_input_violations}}) v
ANTI JOIN sound USING (channel, order_id)
LEFT JOIN worth USING (channel, order_id)
WHERE channel <> 'rules'
GROUP BY channel, problem
