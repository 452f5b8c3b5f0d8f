WITH fetches AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS number FROM (SELECT DISTINCT snapshot_ts FROM raw_suburbs)
), listed AS (
    SELECT number, {{title: suburb_name}} AS suburb, true AS present,
        min([longitude, latitude]) FILTER (longitude IS NOT NULL AND latitude IS NOT NULL) AS point
    FROM raw_suburbs JOIN fetches USING (snapshot_ts) WHERE trim(suburb_name, ' ') <> '' GROUP BY ALL
)
SELECT snapshot_ts, suburb,
    CASE WHEN a.present IS NULL THEN 'added' WHEN b.present IS NULL THEN 'removed' ELSE 'moved' END AS change,
    a.point[1] AS old_longitude, a.point[2] AS old_latitude, b.point[1] AS new_longitude, b.point[2] AS new_latitude
FROM (SELECT * REPLACE (number + 1 AS number) FROM listed) a FULL JOIN listed b USING (number, suburb)
JOIN fetches USING (number)
WHERE number > 1 AND (a.present IS NULL OR b.present IS NULL OR a.point IS DISTINCT FROM b.point)
