SELECT 3 AS col_no, 'SUBURB' AS expected_name
UNION ALL SELECT 4, 'DWELLING'
UNION ALL SELECT (19 + n)::INT, ['MAR', 'JUN', 'SEP', 'DEC'][n % 4 + 1] || '_' || (2021 + n // 4) FROM range(21) steps(n)
