WITH RECURSIVE spokes AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY sample_id) AS hub
    FROM order_header WHERE sample_id IS NOT NULL
    UNION
    SELECT order_id, min(order_id) OVER (PARTITION BY barcode)
    FROM order_header WHERE barcode <> ''
), links AS (
    SELECT order_id AS a, hub AS b FROM spokes UNION SELECT hub, order_id FROM spokes
), reach AS (
    -- A group's lowest order has no link to a lower one, so only such orders need to spread.
    SELECT order_id, order_id AS origin
    FROM order_header
    WHERE order_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT l.b, r.origin FROM reach r JOIN links l ON l.a = r.order_id AND l.b > r.origin
)
SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach
GROUP BY order_id
