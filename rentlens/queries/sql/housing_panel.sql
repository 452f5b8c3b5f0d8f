SELECT suburb, dwelling_type, bedrooms, dwelling_scope, quarter, quarter_date, year,
    max(median_rent) FILTER (median_rent > 0) AS median_rent,
    max(total_bonds) FILTER (total_bonds >= 0) AS total_bonds,
    max(new_bonds) FILTER (new_bonds >= 0) AS new_bonds
FROM fct_housing WHERE dwelling_type IS NOT NULL GROUP BY ALL
