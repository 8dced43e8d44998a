-- What the recorded service answers for the barcodes of a relation "asked".
WITH replies AS (
    SELECT p.barcode, p.http_status, r.profit,
           row_number() OVER (PARTITION BY p.barcode ORDER BY p.payload_id) AS n
    FROM profit_payloads p
    JOIN {{profit_reply_parse}} r ON r.payload_id = p.payload_id
), tries AS (
    SELECT t.barcode, t.n, if(r.n IS NULL, 404, r.http_status) AS status,
           CASE WHEN status NOT BETWEEN 400 AND 599 THEN r.profit END AS found
    FROM (SELECT barcode, unnest([1, 2, 3, 4, 5]) AS n FROM asked WHERE barcode <> '') t
    LEFT JOIN replies r ON r.barcode = t.barcode AND r.n = t.n
)
SELECT barcode, found AS profit, found IS NULL AS failed, n AS calls, status AS last_status,
       [0, 1, 3, 7, 15][n] AS backoff_seconds
FROM tries
WHERE found IS NOT NULL OR status BETWEEN 400 AND 499 OR n = 5
QUALIFY n = min(n) OVER (PARTITION BY barcode)
UNION ALL
SELECT barcode, NULL, true, 0, NULL, 0 FROM asked WHERE barcode = ''
