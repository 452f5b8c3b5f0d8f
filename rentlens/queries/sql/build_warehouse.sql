WITH contents AS (
    SELECT 'stg_suburbs' AS relation, to_json(t) AS line FROM stg_suburbs t
    UNION ALL SELECT 'stg_rents', to_json(t) FROM stg_rents t
    UNION ALL SELECT 'stg_all_bonds', to_json(t) FROM stg_all_bonds t
    UNION ALL SELECT 'stg_new_bonds', to_json(t) FROM stg_new_bonds t
    UNION ALL SELECT 'stg_occupations', to_json(t) FROM stg_occupations t
    UNION ALL SELECT 'fct_housing', to_json(t) FROM fct_housing t
    UNION ALL SELECT 'dim_suburbs', to_json(t) FROM dim_suburbs t
    UNION ALL SELECT 'fct_occupations', to_json(t) FROM fct_occupations t
    UNION ALL SELECT 'dim_occupations', to_json(t) FROM dim_occupations t
    UNION ALL SELECT 'dim_sa_geography', to_json(t) FROM dim_sa_geography t
    UNION ALL SELECT unnest(['stg_suburbs', 'stg_rents', 'stg_all_bonds', 'stg_new_bonds', 'stg_occupations',
        'fct_housing', 'dim_suburbs', 'fct_occupations', 'dim_occupations', 'dim_sa_geography']), NULL
)
SELECT relation, CASE WHEN relation LIKE 'stg%' THEN 'view' ELSE 'table' END AS kind,
    count(line) AS row_count, count(DISTINCT line) AS distinct_rows
FROM contents GROUP BY ALL
