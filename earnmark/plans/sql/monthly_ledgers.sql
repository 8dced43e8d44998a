SELECT 'standard' AS channel, * FROM {{monthly_standard_ledger}}
UNION ALL BY NAME
SELECT 'partner' AS channel, * FROM {{monthly_partner_ledger}}
