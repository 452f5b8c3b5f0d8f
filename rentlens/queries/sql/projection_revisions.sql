SELECT *, coalesce(new_workers, 0) - coalesce(old_workers, 0) AS difference,
    CASE WHEN old_workers IS NULL THEN 'added' WHEN new_workers IS NULL THEN 'removed' ELSE 'restated' END AS change
FROM (
    SELECT sa2_area, occupation_group_code, year,
        (sum(projected_workers) FILTER (age = 2))::BIGINT AS old_workers,
        (sum(projected_workers) FILTER (age = 1))::BIGINT AS new_workers
    FROM occupation_figures WHERE sa2_area IS NOT NULL AND occupation_group_code IS NOT NULL GROUP BY ALL
)
WHERE old_workers IS DISTINCT FROM new_workers
