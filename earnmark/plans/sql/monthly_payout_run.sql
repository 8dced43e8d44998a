WITH report_rows AS (
    SELECT 'standard_details' AS report, revenue_payment + revenue_refund AS revenue,
           commission_final
    FROM {{standard_details}}
    UNION ALL
    SELECT 'partner_details', revenue_payment + revenue_refund, commission_final
    FROM {{partner_details}}
    UNION ALL
    SELECT channel || '_summary', revenue, commission_final FROM {{both_summaries}}
)
SELECT n.report, count(r.report) AS row_count,
       coalesce(sum(revenue), 0)::DECIMAL(22, 8) AS revenue,
       coalesce(sum(commission_final), 0)::DECIMAL(32, 16) AS commission_final
FROM (VALUES ('standard_details'), ('standard_summary'),
             ('partner_details'), ('partner_summary')) AS n(report)
LEFT JOIN report_rows r ON r.report = n.report
GROUP BY n.report
