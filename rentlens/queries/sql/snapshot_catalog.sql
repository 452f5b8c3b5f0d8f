WITH files AS (
    SELECT *, CASE WHEN {{name_time: file_name}} IS NOT NULL THEN {{name_prefix: file_name}} END AS prefix,
        {{name_time: file_name}} AS snapshot_ts
    FROM (SELECT 'workbooks' AS source, file_name FROM workbooks UNION SELECT 'feed_pages', file_name FROM feed_pages)
)
SELECT *, prefix IS NOT NULL
    AND row_number() OVER (PARTITION BY source, prefix ORDER BY snapshot_ts DESC, file_name DESC) = 1 AS is_latest
FROM files
