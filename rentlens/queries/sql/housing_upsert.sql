WITH panels AS (
    SELECT suburb, dwelling_type, bedrooms, quarter, snapshot_ts,
        [max(median_rent) FILTER (median_rent > 0), max(total_bonds) FILTER (total_bonds >= 0),
         max(new_bonds) FILTER (new_bonds >= 0)] AS figures
    FROM release_facts WHERE dwelling_type IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM panels
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY suburb, dwelling_type, bedrooms, quarter ORDER BY snapshot_ts)
)
SELECT suburb, dwelling_type, bedrooms, quarter, arg_max(figures, snapshot_ts)[1] AS median_rent,
    arg_max(figures, snapshot_ts)[2] AS total_bonds, arg_max(figures, snapshot_ts)[3] AS new_bonds,
    min(snapshot_ts) AS first_seen_ts, max(snapshot_ts) AS last_changed_ts, count(*) - 1 AS revisions
FROM changes GROUP BY ALL
