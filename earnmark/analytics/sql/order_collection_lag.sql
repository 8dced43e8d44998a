WITH lags AS (
    SELECT h.order_id, date_trunc('month', h.created_date)::DATE AS period_start,
           lower(h.charge_method) AS charge_method,
           min(p.created_at::DATE - h.created_date::DATE)::INT AS waited
    FROM order_header h
    LEFT JOIN {{valued_payments}} p
           ON p.order_id = h.order_id AND p.deleted_at IS NULL AND p.amount > 0
    WHERE h.created_date IS NOT NULL AND lower(h.charge_method) <> 'partner'
    GROUP BY ALL
)
SELECT period_start, charge_method, count(*) AS order_count, count(waited) AS paid_orders,
       list(waited ORDER BY waited NULLS LAST)[(count(waited) + 1) // 2] AS median_days,
       list(waited ORDER BY waited NULLS LAST)[(9 * count(waited) + 9) // 10] AS p90_days,
       max(waited) AS max_days
FROM lags
GROUP BY period_start, charge_method
