WITH areas AS (SELECT DISTINCT suburb, sa2_area FROM suburb_area_links),
totals AS (
    SELECT suburb, occupation_group, sum(projected_workers) AS employed FROM areas JOIN stg_occupations USING (sa2_area)
    WHERE year = 2026 AND occupation_group IS NOT NULL AND projected_workers > 0 GROUP BY ALL
), leaders AS (
    SELECT suburb, sum(employed)::BIGINT AS workers, first(occupation_group ORDER BY employed DESC, occupation_group) AS top_group,
        max(employed) / sum(employed) AS top_share
    FROM totals GROUP BY suburb
)
SELECT * FROM (SELECT suburb, count(sa2_area) AS linked_areas FROM areas GROUP BY suburb)
LEFT JOIN leaders USING (suburb) LEFT JOIN (SELECT suburb, median_rent FROM rent_vs_market) USING (suburb)
