SELECT a.suburb, a.dwelling_type, a.bedrooms,
    row_number() OVER (PARTITION BY a.suburb, a.dwelling_type, a.bedrooms ORDER BY b.median_rent, nearness)::INT AS choice,
    a.median_rent, neighbour, b.median_rent AS neighbour_rent, distance_km, a.median_rent - b.median_rent AS weekly_saving
FROM suburb_neighbours n JOIN housing_panel a USING (suburb)
JOIN housing_panel b ON b.suburb = n.neighbour AND a.dwelling_type = b.dwelling_type
    AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.quarter = b.quarter
WHERE a.quarter = '2026-Q1' AND b.median_rent < a.median_rent QUALIFY choice <= 3
