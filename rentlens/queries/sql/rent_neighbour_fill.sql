-- Every pass carries all rows, and the passes end after one that sets nothing.
WITH RECURSIVE links AS MATERIALIZED (SELECT suburb, neighbour FROM suburb_neighbours),
passes AS (
    SELECT suburb, dwelling_type, bedrooms, median_rent::DOUBLE AS estimated_rent,
        CASE WHEN median_rent IS NOT NULL THEN 0 END AS fill_round, 0 AS pass
    FROM housing_panel WHERE quarter = '2026-Q1'
    UNION ALL
    SELECT a.suburb, a.dwelling_type, a.bedrooms, coalesce(a.estimated_rent, avg(b.estimated_rent)),
        coalesce(a.fill_round, CASE WHEN count(b.estimated_rent) > 0 THEN a.pass + 1 END), a.pass + 1
    FROM passes a LEFT JOIN links USING (suburb)
    LEFT JOIN passes b ON b.suburb = neighbour AND a.dwelling_type = b.dwelling_type AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms
    WHERE a.pass = (SELECT max(fill_round) FROM passes)
    GROUP BY a.suburb, a.dwelling_type, a.bedrooms, a.estimated_rent, a.fill_round, a.pass
)
SELECT * EXCLUDE (pass) FROM passes QUALIFY pass = max(pass) OVER ()
