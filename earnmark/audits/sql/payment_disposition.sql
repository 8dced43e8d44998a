WITH claims AS MATERIALIZED {{standard_orders}}
SELECT p.payment_id, p.order_id, p.usd AS revenue_usd,
       CASE WHEN p.deleted_at IS NOT NULL THEN 'deleted'
            WHEN NOT p.has_charge THEN 'no_charge'
            WHEN h.order_id IS NULL THEN 'no_order'
            WHEN lower(h.charge_method) = 'partner' THEN 'partner_order'
            WHEN p.order_id NOT IN (SELECT order_id FROM claims) THEN 'excluded'
            WHEN p.order_id NOT IN (
                SELECT order_id FROM claims WHERE problem IS DISTINCT FROM 'unowned') THEN 'unowned'
            WHEN d.bad_fee OR p.order_id NOT IN (
                SELECT order_id FROM claims WHERE problem IS NULL) THEN 'quarantined'
            WHEN l.order_id IS NULL THEN 'repeat_sample'
            WHEN l.is_sandbox THEN 'sandbox'
            WHEN p.usd IS NULL THEN 'no_value'
            ELSE 'counted' END AS outcome
FROM {{valued_payments}} p
LEFT JOIN order_header h ON h.order_id = p.order_id
LEFT JOIN {{order_deductions}} d ON d.order_id = p.order_id
LEFT JOIN {{standard_ledger}} l ON l.order_id = p.order_id
WHERE p.period_start = DATE '2026-02-01'
