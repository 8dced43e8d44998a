SELECT key AS barcode, amount AS profit, text IS NOT DISTINCT FROM 'NA' AS failed
FROM {{payload_members}}
WHERE origin = 'cache'
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY key)
