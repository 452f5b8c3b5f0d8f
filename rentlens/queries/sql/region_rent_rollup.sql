WITH regions AS (SELECT suburb, min(sa4_area) AS sa4_area FROM suburb_area_links GROUP BY suburb HAVING count(DISTINCT sa4_area) = 1)
SELECT sa4_area, quarter, count(*) AS suburbs, sum(total_bonds)::BIGINT AS total_bonds, sum(new_bonds)::BIGINT AS new_bonds,
    sum(median_rent * total_bonds) / nullif(sum(total_bonds) FILTER (median_rent IS NOT NULL), 0) AS weighted_rent
FROM housing_panel LEFT JOIN regions USING (suburb) WHERE dwelling_scope = 'All' GROUP BY ALL
