WITH steps AS (
    SELECT *, lag(median_rent) OVER w AS earlier, lag(total_bonds) OVER w AS weight
    FROM housing_panel WINDOW w AS (PARTITION BY suburb, dwelling_type, bedrooms ORDER BY quarter)
), links AS (
    SELECT dwelling_type, quarter, count(*) FILTER (usable) AS matched_series,
        sum(weight * median_rent) FILTER (usable) / sum(weight * earlier) FILTER (usable) AS link
    FROM (SELECT *, median_rent IS NOT NULL AND earlier IS NOT NULL AND weight > 0 AS usable FROM steps) GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY dwelling_type ORDER BY quarter) AS rent_index FROM links
