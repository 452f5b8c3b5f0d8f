SELECT column_name, bad_value, count(*) AS occurrences, count(DISTINCT suburb) AS suburbs
FROM (
    SELECT 'dwelling_type' AS column_name, dwelling_type AS bad_value, suburb FROM fct_housing
    WHERE dwelling_type NOT IN ('Flat', 'House', 'Townhouse', 'All Dwellings')
    UNION ALL SELECT 'bedrooms', bedrooms::VARCHAR, suburb FROM fct_housing WHERE bedrooms NOT BETWEEN 1 AND 4
)
GROUP BY ALL
