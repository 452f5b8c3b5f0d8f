WITH names AS (SELECT occupation_detail_code, min(occupation_group) AS occupation_group FROM dim_occupations GROUP BY ALL),
totals AS (
    SELECT sa2_area, occupation_group, sum(projected_workers)::BIGINT AS workers
    FROM fct_occupations JOIN names USING (occupation_detail_code)
    WHERE year = 2026 AND sa2_area IS NOT NULL AND projected_workers IS NOT NULL AND occupation_group IS NOT NULL GROUP BY ALL
)
SELECT *, workers / nullif(sum(workers) OVER w, 0) AS share, rank() OVER (w ORDER BY workers DESC)::INT AS group_rank
FROM totals WINDOW w AS (PARTITION BY sa2_area) QUALIFY group_rank <= 3
