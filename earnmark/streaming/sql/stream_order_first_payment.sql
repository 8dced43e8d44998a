SELECT h.order_id, count(p.payment_id) AS payment_count,
       first(p.payment_id ORDER BY p.created_at, p.payment_id) AS first_payment_id,
       min(p.created_at) AS first_paid_at
FROM order_header h
LEFT JOIN {{valued_payments}} p
       ON p.order_id = h.order_id AND p.deleted_at IS NULL AND p.amount > 0
      AND p.created_at >= h.created_date AND p.created_at < h.created_date + INTERVAL 7 DAY
WHERE h.created_date IS NOT NULL AND lower(h.charge_method) <> 'partner'
GROUP BY h.order_id
