SELECT * EXCLUDE (channel) FROM {{both_summaries}} WHERE channel = 'partner'
