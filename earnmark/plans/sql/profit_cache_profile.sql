SELECT count(*) AS entries, count(*) FILTER (fetched) AS fetched_entries,
       count(*) FILTER (failed) AS failed_entries, count(*) FILTER (profit = 0) AS zero_entries,
       count(*) FILTER (profit <> 0) AS nonzero_entries,
       count(*) FILTER (profit IS NULL AND NOT failed) AS unreadable_entries
FROM {{profit_cache_refresh}}
