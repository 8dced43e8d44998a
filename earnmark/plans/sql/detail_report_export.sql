SELECT channel,
       row_number() OVER (
           PARTITION BY channel ORDER BY sample_id, patient_id, customer_id, order_time) AS line_no,
       * EXCLUDE (channel)
FROM (SELECT 'standard' AS channel, * FROM {{standard_details}}
      UNION ALL
      SELECT 'partner', * FROM {{partner_details}})
