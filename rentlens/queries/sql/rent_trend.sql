SELECT suburb, dwelling_type, bedrooms, quarter, median_rent,
    median_rent - lag(median_rent) OVER w AS quarter_change,
    100 * quarter_change / lag(median_rent) OVER w AS quarter_change_pct,
    median_rent - lag(median_rent, 4) OVER w AS year_change,
    100 * year_change / lag(median_rent, 4) OVER w AS year_change_pct
FROM housing_panel WINDOW w AS (PARTITION BY suburb, dwelling_type, bedrooms ORDER BY quarter)
