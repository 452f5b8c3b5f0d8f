SELECT quarter, CASE grouping(dwelling_type, bedrooms) WHEN 0 THEN 'segment' WHEN 1 THEN 'type' ELSE 'market' END AS level,
    dwelling_type, bedrooms, count(DISTINCT suburb) AS suburbs,
    sum(total_bonds)::BIGINT AS total_bonds, sum(new_bonds)::BIGINT AS new_bonds, avg(median_rent) AS mean_rent,
    sum(median_rent * total_bonds) / nullif(sum(total_bonds) FILTER (median_rent IS NOT NULL), 0) AS weighted_rent
FROM housing_panel WHERE dwelling_scope = 'Detailed' GROUP BY quarter, ROLLUP (dwelling_type, bedrooms)
