SELECT suburb, dwelling_type, bedrooms, year, count(median_rent) AS rent_quarters, avg(median_rent) AS mean_rent,
    min(median_rent) AS lowest_rent, max(median_rent) AS highest_rent, sum(new_bonds)::BIGINT AS new_bonds,
    arg_max(total_bonds, quarter) FILTER (total_bonds IS NOT NULL) AS closing_bonds
FROM housing_panel GROUP BY ALL
