WITH RECURSIVE taken AS (
    SELECT suburb, median_rent FROM rent_vs_market JOIN located_suburbs USING (suburb) WHERE median_rent IS NOT NULL
), links AS MATERIALIZED (
    SELECT n.suburb, neighbour FROM suburb_neighbours n JOIN taken a USING (suburb) JOIN taken b ON b.suburb = neighbour
    WHERE 20 * abs(a.median_rent - b.median_rent) <= least(a.median_rent, b.median_rent)
), reach(suburb, other) AS (
    SELECT suburb, suburb FROM taken
    UNION SELECT reach.suburb, neighbour FROM reach JOIN links ON links.suburb = other
)
SELECT *, count(*) OVER (PARTITION BY zone) AS zone_size, avg(median_rent) OVER (PARTITION BY zone) AS zone_rent
FROM taken JOIN (SELECT suburb, min(other) AS zone FROM reach GROUP BY suburb) USING (suburb)
