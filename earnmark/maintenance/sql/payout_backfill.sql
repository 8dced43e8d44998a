SELECT * FROM {{monthly_summaries}}
