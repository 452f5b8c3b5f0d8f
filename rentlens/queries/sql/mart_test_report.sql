WITH rules AS (
    SELECT table_name, unnest(names) AS column_name, rule FROM (VALUES
        ('dim_suburbs', [NULL::VARCHAR], 'exact_row_count'),
        ('fct_housing', ['suburb', 'dwelling_type', 'quarter', 'year'], 'not_null'),
        ('fct_housing', ['dwelling_type', 'bedrooms'], 'accepted_values'),
        ('fct_occupations', ['year'], 'not_null'),
        ('dim_sa_geography', ['sa2_area', 'sa4_area'], 'not_null'),
        ('dim_sa_geography', ['sa2_area'], 'unique'),
        ('dim_occupations', ['occupation_group_code', 'occupation_group', 'occupation_detail_code', 'occupation_detail'], 'not_null'),
        ('dim_occupations', ['occupation_detail_code', 'occupation_detail'], 'unique')
    ) declared(table_name, names, rule)
), found AS (
    SELECT table_name, column_name, 'not_null' AS rule, failing_rows AS failures FROM not_null_violations
    UNION ALL SELECT table_name, column_name, 'unique', 1 FROM unique_violations WHERE table_name <> 'stg_suburbs'
    UNION ALL SELECT 'fct_housing', column_name, 'accepted_values', 1 FROM accepted_value_violations
    UNION ALL SELECT 'dim_suburbs', NULL, 'exact_row_count', (count(*) <> 155)::INT FROM dim_suburbs
    UNION ALL SELECT *, 0 FROM rules
)
SELECT table_name, column_name, rule, CASE rule WHEN 'exact_row_count' THEN 'warn' ELSE 'error' END AS severity,
    sum(failures)::BIGINT AS failures,
    CASE WHEN sum(failures) = 0 THEN 'pass' WHEN rule = 'exact_row_count' THEN 'warn' ELSE 'fail' END AS status
FROM found GROUP BY table_name, column_name, rule
