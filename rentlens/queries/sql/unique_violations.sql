SELECT *, count(*) AS occurrences
FROM (
    SELECT 'dim_sa_geography' AS table_name, 'sa2_area' AS column_name, sa2_area AS repeated_value FROM dim_sa_geography
    UNION ALL SELECT 'dim_occupations', 'occupation_detail_code', occupation_detail_code FROM dim_occupations
    UNION ALL SELECT 'dim_occupations', 'occupation_detail', occupation_detail FROM dim_occupations
    UNION ALL SELECT 'stg_suburbs', 'suburb', suburb FROM stg_suburbs
)
WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
