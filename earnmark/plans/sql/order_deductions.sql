WITH lines AS (
    SELECT order_id, list(item_type_id) AS types, sum(markup) AS markup,
           bool_or(item_type_id BETWEEN 30001 AND 30999
                   AND item_type_id NOT IN (30001, 30003)) AS non_earning
    FROM order_items
    GROUP BY order_id
), last_fees AS (
    SELECT *, bool_or(fee IS NULL) OVER (PARTITION BY order_id, fee_kind) AS any_unreadable
    FROM {{fee_entries}}
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY order_id, fee_kind)
), amounts AS (
    SELECT h.order_id,
           (CASE WHEN list_contains(l.types, 30001) THEN 1051
                 WHEN list_contains(l.types, 30003) THEN 101 ELSE 0 END)::DECIMAL(18, 2) AS kit_amount,
           coalesce(l.non_earning, false) AS non_earning,
           coalesce(l.markup, 0)::DECIMAL(18, 2) AS markup,
           coalesce(a.fee, 0)::DECIMAL(18, 2) AS consultation_fee,
           coalesce(b.fee, 0)::DECIMAL(18, 2) AS concierge_fee,
           coalesce(a.any_unreadable, false) AS bad_fee
    FROM order_header h
    LEFT JOIN lines l ON l.order_id = h.order_id
    LEFT JOIN last_fees a ON a.order_id = h.order_id AND a.fee_kind = 'consultation'
    LEFT JOIN last_fees b ON b.order_id = h.order_id AND b.fee_kind = 'concierge'
)
SELECT *, concat_ws('; ',
    CASE kit_amount WHEN 1051 THEN '$1051.00 Kit A' WHEN 101 THEN '$101.00 Kit B' END,
    CASE WHEN markup > 0 THEN '$' || markup || ' Markup' END,
    CASE WHEN consultation_fee > 0 THEN '$' || consultation_fee || ' Consultation Fee' END,
    CASE WHEN concierge_fee > 0 THEN '$' || concierge_fee || ' Concierge Fee' END) AS comment
FROM amounts
