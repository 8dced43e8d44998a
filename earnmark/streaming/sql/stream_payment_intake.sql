SELECT payment_id, order_id, period_start,
       CASE WHEN deleted_at IS NOT NULL THEN 'deleted'
            WHEN charge_id IS NULL OR amount IS NULL OR created_at IS NULL THEN 'incomplete'
            WHEN order_id IS NULL THEN 'no_order'
            WHEN rate IS NULL THEN 'unknown_currency'
            WHEN received_at >= period_start + INTERVAL 1 MONTH THEN 'late'
            ELSE 'accepted' END AS route,
       if(route IN ('late', 'accepted'), usd, NULL) AS revenue_usd
FROM {{valued_payments}}
