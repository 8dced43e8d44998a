WITH earning AS (
    SELECT o.* EXCLUDE (problem), coalesce(p.failed, false) AS failed,
           CASE WHEN profit > 0 THEN profit WHEN profit <= 0 THEN 0 END AS plus,
           CASE WHEN profit < 0 THEN profit WHEN profit >= 0 THEN 0 END AS minus, '' AS remark
    FROM {{monthly_partner_orders}} o
    LEFT JOIN {{known_profits}} p ON p.barcode = o.barcode
    WHERE o.problem IS NULL
)
SELECT * FROM {{allocated_rows}}
