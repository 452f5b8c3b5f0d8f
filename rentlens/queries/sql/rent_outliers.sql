WITH centred AS (
    SELECT suburb, dwelling_type, bedrooms, quarter, median_rent, median(median_rent::DOUBLE) OVER w AS series_median
    FROM housing_panel WHERE median_rent IS NOT NULL
    WINDOW w AS (PARTITION BY suburb, dwelling_type, bedrooms) QUALIFY count(*) OVER w >= 8
)
SELECT *, median(abs(median_rent - series_median)) OVER (PARTITION BY suburb, dwelling_type, bedrooms) AS deviation_median,
    CASE WHEN median_rent > series_median THEN 'high' ELSE 'low' END AS direction
FROM centred QUALIFY abs(median_rent - series_median) > greatest(6 * deviation_median, series_median / 4)
