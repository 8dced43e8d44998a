SELECT p.*, date_trunc('month', p.created_at)::DATE AS period_start,
       c.charge_id IS NOT NULL AS has_charge, c.order_id, lower(c.currency) AS currency, r.rate,
       (p.amount * r.rate)::DECIMAL(22, 8) AS usd
FROM {{current_payments}} p
LEFT JOIN charges c ON c.charge_id = p.charge_id
LEFT JOIN {{exchange_rates}} r ON r.currency = lower(c.currency)
