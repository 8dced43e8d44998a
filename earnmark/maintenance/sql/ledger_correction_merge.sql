SELECT sample_id,
       CASE WHEN a.order_id IS NULL THEN 'insert'
            WHEN b.order_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       a.order_id AS old_order_id, b.order_id AS new_order_id,
       a.commission_final AS old_final, b.commission_final AS new_final,
       (coalesce(new_final, 0) - coalesce(old_final, 0))::DECIMAL(32, 16) AS final_change
FROM {{standard_ledger with current_payments=closed_payments}} a
FULL JOIN {{standard_ledger}} b USING (sample_id)
WHERE a IS DISTINCT FROM b
