SELECT *, date_trunc('month', created_date)::DATE AS period_start
FROM order_header
WHERE lower(charge_method) = 'partner' AND lower(note) IS DISTINCT FROM 'redraw'
