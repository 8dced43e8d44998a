SELECT *
FROM {{partner_channel_orders}}
WHERE created_date IS NOT NULL AND sample_id IS NOT NULL
  AND sample_id NOT IN (SELECT listed_id FROM {{exclusion_ids}} WHERE list_name = 'partner_sample')
