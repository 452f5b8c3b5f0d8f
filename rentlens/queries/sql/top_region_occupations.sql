WITH names AS (SELECT occupation_detail_code, min(occupation_detail) AS occupation_detail FROM dim_occupations GROUP BY ALL),
regions AS (SELECT sa2_area, min(sa4_area) AS sa4_area FROM dim_sa_geography GROUP BY ALL),
totals AS (
    SELECT sa4_area, year, occupation_detail_code, occupation_detail, sum(projected_workers)::BIGINT AS workers
    FROM fct_occupations JOIN names USING (occupation_detail_code) JOIN regions USING (sa2_area)
    WHERE sa4_area IS NOT NULL AND projected_workers IS NOT NULL GROUP BY ALL
)
SELECT *, workers / nullif(sum(workers) OVER w, 0) AS share, rank() OVER (w ORDER BY workers DESC)::INT AS detail_rank
FROM totals WINDOW w AS (PARTITION BY sa4_area, year) QUALIFY detail_rank <= 10
