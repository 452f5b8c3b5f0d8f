WITH sales AS (
    SELECT DISTINCT sale_id, price, {{title: suburb}} AS listed_as, lower(trim(dwelling, ' ')) AS folded,
        string_split(trim(dwelling, ' '), ' ') AS tokens
    FROM sale_prices WHERE sold_on BETWEEN DATE '2025-04-01' AND DATE '2026-03-31' AND price > 0
)
SELECT suburb, dwelling_type, bedrooms, median_rent, count(*) AS sale_count, median(price::DOUBLE) AS median_price,
    100 * 52 * median_rent / median(price::DOUBLE) AS gross_yield_pct
FROM housing_panel JOIN sales ON listed_as = {{title: suburb}}
    AND dwelling_type = CASE folded WHEN 'all dwellings' THEN 'All Dwellings' WHEN 'other' THEN 'Other' ELSE tokens[1] END
    AND bedrooms IS NOT DISTINCT FROM ({{half_away: tokens[2]}})
WHERE dwelling_scope = 'Detailed' AND quarter = '2026-Q1' AND median_rent IS NOT NULL
GROUP BY suburb, dwelling_type, bedrooms, median_rent
