WITH per_area AS (
    SELECT sa4_area, sa2_area, occupation_detail_code,
        sum(projected_workers) FILTER (year = 2021) AS early, sum(projected_workers) FILTER (year = 2036) AS late
    FROM stg_occupations GROUP BY ALL
), regions AS (
    SELECT sa4_area, occupation_detail_code, count(*) AS areas, sum(early)::BIGINT AS workers_2021, sum(late)::BIGINT AS workers_2036
    FROM per_area WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT *, workers_2036 - workers_2021 AS growth,
    CASE WHEN least(workers_2021, workers_2036) > 0 THEN 100 * ((workers_2036 / workers_2021) ** (1 / 15) - 1) END AS annual_growth_pct,
    rank() OVER (PARTITION BY sa4_area ORDER BY workers_2036 - workers_2021 DESC)::INT AS growth_rank
FROM regions
