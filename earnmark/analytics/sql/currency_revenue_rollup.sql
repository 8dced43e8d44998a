SELECT period_start, currency, count(*) AS payment_count, count(*) - count(usd) AS unvalued_count,
       coalesce(sum(usd) FILTER (usd > 0), 0)::DECIMAL(22, 8) AS revenue_payment,
       coalesce(sum(usd) FILTER (usd < 0), 0)::DECIMAL(22, 8) AS revenue_refund
FROM (SELECT period_start, if(rate IS NULL, 'unknown', currency) AS currency, usd
      FROM {{valued_payments}}
      WHERE deleted_at IS NULL AND created_at IS NOT NULL)
GROUP BY CUBE (period_start, currency)
