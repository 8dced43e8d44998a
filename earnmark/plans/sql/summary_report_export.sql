SELECT * FROM {{both_summaries}}
