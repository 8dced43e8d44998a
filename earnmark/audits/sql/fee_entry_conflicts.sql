SELECT order_id, fee_kind, count(*) AS entries, count(*) - count(fee) AS unreadable_entries,
       first(amount ORDER BY row_seq) AS first_fee, last(amount ORDER BY row_seq) AS applied_fee,
       (max(amount) - min(amount))::DECIMAL(18, 2) AS fee_spread
FROM (SELECT *, coalesce(fee, 0) AS amount FROM {{fee_entries}})
GROUP BY order_id, fee_kind
HAVING count(DISTINCT amount) > 1
