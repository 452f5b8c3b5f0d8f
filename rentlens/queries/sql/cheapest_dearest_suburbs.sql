SELECT quarter, dwelling_type, bedrooms, side,
    row_number() OVER (PARTITION BY quarter, dwelling_type, bedrooms, side ORDER BY sign * median_rent, suburb)::INT AS place,
    suburb, median_rent
FROM housing_panel, (VALUES ('cheapest', 1), ('dearest', -1)) sides(side, sign)
WHERE median_rent IS NOT NULL QUALIFY place <= 10
