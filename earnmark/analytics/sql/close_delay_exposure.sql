WITH views AS (
    SELECT *, period_start + INTERVAL 1 MONTH + to_days(wait_days) AS closed_at,
           received_at < closed_at AND coalesce(deleted_at >= closed_at, true) AS counted_then,
           deleted_at IS NULL AS counts_now
    FROM (SELECT *, unnest(range(31))::INTEGER AS wait_days
          FROM {{valued_payments}}
          WHERE created_at IS NOT NULL)
)
SELECT period_start, wait_days,
       count(*) FILTER (counts_now AND NOT counted_then) AS missed_payments,
       coalesce(sum(usd) FILTER (counts_now AND NOT counted_then), 0)::DECIMAL(22, 8)
           AS missed_revenue,
       count(*) FILTER (counted_then AND NOT counts_now) AS withdrawn_payments,
       coalesce(sum(usd) FILTER (counted_then AND NOT counts_now), 0)::DECIMAL(22, 8)
           AS withdrawn_revenue
FROM views
GROUP BY period_start, wait_days
