WITH ledger AS MATERIALIZED {{monthly_ledgers}},
listed AS (
    SELECT *, unnest(if(in_standard, ['standard', 'partner'], ['partner'])) AS channel
    FROM {{monthly_roster}}
), by_user AS (
    SELECT period_start, channel, sales_user_id AS user_id,
           sum(revenue_payment + revenue_refund) AS net, sum(paid_total) AS given
    FROM ledger
    GROUP BY ALL
), by_role AS (
    SELECT period_start, channel, paid_role_id AS role_id, sum(paid_to_senior) AS received
    FROM ledger
    GROUP BY ALL
), exact AS (
    SELECT period_start, channel, user_id AS new_sales_id, role_id AS sales_id,
           senior_role_id AS senior_sales_id, user_name AS sales_name,
           coalesce(net, 0) AS revenue, revenue * 0.04 AS commission_from_self,
           coalesce(received, 0) AS commission_from_others,
           -coalesce(given, 0) AS commission_to_others,
           commission_from_self + commission_from_others + commission_to_others AS commission_final
    FROM listed
    LEFT JOIN by_user USING (period_start, channel, user_id)
    LEFT JOIN by_role USING (period_start, channel, role_id)
)
SELECT period_start, channel, new_sales_id, sales_id, senior_sales_id, sales_name,
       round_even(COLUMNS('^(revenue|commission_.*)$'), 2)::DECIMAL(18, 2) AS "\1"
FROM exact
