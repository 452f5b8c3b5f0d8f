SELECT suburb, dwelling_type, bedrooms, quarter, median_rent, count(*) OVER w AS peers,
    median(median_rent::DOUBLE) OVER w AS market_median, 100 * percent_rank() OVER (w ORDER BY median_rent) AS percentile
FROM housing_panel WHERE median_rent IS NOT NULL WINDOW w AS (PARTITION BY dwelling_type, bedrooms, quarter)
