-- Dollars per unit of currency at the end of February 2026.
SELECT currency, rate::DECIMAL(20, 6) AS rate
FROM (VALUES ('usd', 1), ('eur', 1.18), ('gbp', 1.37), ('chf', 1.29), ('nok', 0.103),
             ('sek', 0.112), ('mxn', 0.057), ('jpy', 0.0066), ('dkk', 0.159)) AS r(currency, rate)
