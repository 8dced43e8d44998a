WITH objects AS (
    SELECT payload_id, count(*) AS key_count, count(amount) AS number_count, max(amount) AS number
    FROM {{payload_members}}
    GROUP BY payload_id
), named AS (
    SELECT payload_id, amount
    FROM {{payload_members}}
    WHERE key IN ('data', 'profit', 'labProfit', 'result') AND text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payload_id
        ORDER BY list_position(['data', 'profit', 'labProfit', 'result'], key)) = 1
)
SELECT p.payload_id, p.barcode,
       CASE WHEN regexp_full_match(
                    body, '\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN 'bare'
            WHEN n.payload_id IS NOT NULL THEN 'named'
            WHEN key_count = 1 THEN 'single'
            WHEN number_count = 1 THEN 'only_numeric'
            ELSE 'unknown' END AS shape,
       CASE shape WHEN 'bare' THEN TRY_CAST(body AS DECIMAL(22, 8))
                  WHEN 'named' THEN n.amount
                  WHEN 'unknown' THEN NULL
                  ELSE o.number END AS profit
FROM profit_payloads p
LEFT JOIN objects o ON o.payload_id = p.payload_id
LEFT JOIN named n ON n.payload_id = p.payload_id
WHERE p.origin = 'service'
