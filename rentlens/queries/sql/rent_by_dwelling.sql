SELECT suburb, dwelling_type,
    max(median_rent) FILTER (bedrooms = 1) AS rent_1_bed, max(median_rent) FILTER (bedrooms = 2) AS rent_2_bed,
    max(median_rent) FILTER (bedrooms = 3) AS rent_3_bed, max(median_rent) FILTER (bedrooms = 4) AS rent_4_bed
FROM housing_panel WHERE dwelling_scope = 'Detailed' AND quarter = '2026-Q1' GROUP BY ALL
