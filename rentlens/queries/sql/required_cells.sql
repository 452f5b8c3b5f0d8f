-- Every mart value that must not be null.
SELECT 'fct_housing' AS table_name, suburb AS member,
    unnest(['suburb', 'dwelling_type', 'quarter', 'year']) AS column_name,
    unnest([suburb, dwelling_type, quarter, year::VARCHAR]) AS cell
FROM fct_housing
UNION ALL SELECT 'fct_occupations', sa2_area, 'year', year::VARCHAR FROM fct_occupations
UNION ALL SELECT 'dim_sa_geography', sa2_area, unnest(['sa2_area', 'sa4_area']), unnest([sa2_area, sa4_area])
FROM dim_sa_geography
UNION ALL SELECT 'dim_occupations', occupation_detail_code,
    unnest(['occupation_group_code', 'occupation_group', 'occupation_detail_code', 'occupation_detail']),
    unnest([occupation_group_code, occupation_group, occupation_detail_code, occupation_detail])
FROM dim_occupations
