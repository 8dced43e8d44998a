-- Dollars per unit of currency at the end of January 2026.
SELECT currency, rate::DECIMAL(20, 6) AS rate
FROM (VALUES ('usd', 1), ('eur', 1.20), ('gbp', 1.38), ('chf', 1.31), ('nok', 0.104),
             ('sek', 0.114), ('mxn', 0.058), ('jpy', 0.0066), ('dkk', 0.16)) AS r(currency, rate)
