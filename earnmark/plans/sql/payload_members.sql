-- The last member under each key of every payload that is a JSON object.
WITH objects AS MATERIALIZED (
    SELECT payload_id, origin, body
    FROM profit_payloads
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT payload_id, origin, m.key, m.value ->> '$' AS text,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(text AS DECIMAL(22, 8)) END AS amount
FROM objects, json_each(body) m
QUALIFY m.id = max(m.id) OVER (PARTITION BY payload_id, m.key)
