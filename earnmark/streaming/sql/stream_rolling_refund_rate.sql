SELECT span_start, currency, count(*) AS payment_count,
       sum(greatest(amount, 0))::DECIMAL(18, 2) AS paid,
       sum(least(amount, 0))::DECIMAL(18, 2) AS refunded,
       (-refunded)::DOUBLE / nullif(paid, 0)::DOUBLE AS refund_rate
FROM (SELECT created_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS span_start, currency, amount
      FROM {{valued_payments}}
      WHERE deleted_at IS NULL AND created_at IS NOT NULL AND amount IS NOT NULL
        AND currency IS NOT NULL)
GROUP BY span_start, currency
