WITH totals AS (
    SELECT sa4_area, sa2_area, occupation_group_code, sum(projected_workers)::BIGINT AS workers
    FROM stg_occupations WHERE year = 2026 AND projected_workers > 0 GROUP BY ALL
)
SELECT *, workers / sum(workers) OVER (PARTITION BY sa4_area, sa2_area) AS area_share,
    area_share * sum(workers) OVER (PARTITION BY sa4_area)
        / sum(workers) OVER (PARTITION BY sa4_area, occupation_group_code) AS region_quotient,
    area_share * sum(workers) OVER () / sum(workers) OVER (PARTITION BY occupation_group_code) AS overall_quotient
FROM totals WHERE COLUMNS(*) IS NOT NULL
