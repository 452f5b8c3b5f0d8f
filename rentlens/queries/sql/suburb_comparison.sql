WITH paired AS MATERIALIZED (
    SELECT p.*, neighbour FROM suburb_neighbours JOIN housing_panel p USING (suburb) WHERE nearness = 1
)
SELECT a.suburb, b.suburb AS other_suburb, a.dwelling_type, a.bedrooms, a.quarter, a.median_rent,
    b.median_rent AS other_rent, a.median_rent - b.median_rent AS difference,
    100 * difference / b.median_rent AS difference_pct
FROM paired a JOIN housing_panel b
    ON [a.neighbour, a.dwelling_type, a.quarter] = [b.suburb, b.dwelling_type, b.quarter]
    AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms
WHERE a.median_rent IS NOT NULL AND b.median_rent IS NOT NULL
