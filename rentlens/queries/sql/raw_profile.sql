WITH cells AS (
    SELECT dataset AS table_name, snapshot_ts, column_name, cell,
        CASE WHEN column_name IN ('suburb', 'dwelling') THEN 'string' ELSE 'bigint' END AS data_type
    FROM (SELECT snapshot_ts, COLUMNS(* EXCLUDE (snapshot_ts, is_newest))::VARCHAR FROM sheet_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, snapshot_ts))))
    UNION ALL
    SELECT 'raw_suburbs', snapshot_ts, column_name, cell, CASE column_name WHEN 'suburb_name' THEN 'string' ELSE 'double' END
    FROM (SELECT snapshot_ts, COLUMNS(* EXCLUDE (snapshot_ts))::VARCHAR FROM raw_suburbs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'raw_occupations', snapshot_ts, column_name, cell, 'string'
    FROM raw_occupations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
)
SELECT table_name, snapshot_ts, column_name, data_type, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(cell) = 0 AS all_null
FROM cells GROUP BY ALL
