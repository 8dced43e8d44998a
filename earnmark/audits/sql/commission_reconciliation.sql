WITH summaries AS MATERIALIZED {{both_summaries}},
credits AS (
    SELECT *, (SELECT count(*) FROM summaries s
               WHERE s.channel = l.channel AND s.sales_id = l.paid_role_id) AS holders
    FROM {{both_ledgers}} l
)
SELECT c.channel,
       coalesce(sum(commission_from_revenue), 0)::DECIMAL(32, 16) AS earned,
       coalesce(sum(paid_total - paid_to_senior), 0)::DECIMAL(32, 16) AS house_share,
       coalesce(sum(paid_to_senior) FILTER (holders = 0), 0)::DECIMAL(32, 16) AS lost_credit,
       coalesce(sum(paid_to_senior * (holders - 1)) FILTER (holders > 0), 0)::DECIMAL(32, 16)
           AS doubled_credit,
       (earned - house_share - lost_credit + doubled_credit)::DECIMAL(32, 16) AS payable,
       coalesce(r.paid, 0)::DECIMAL(18, 2) AS reported,
       (reported - payable)::DECIMAL(32, 16) AS rounding_gap
FROM (VALUES ('standard'), ('partner')) AS c(channel)
LEFT JOIN credits USING (channel)
LEFT JOIN (SELECT channel, sum(commission_final) AS paid FROM summaries GROUP BY channel) r
    USING (channel)
GROUP BY c.channel, r.paid
