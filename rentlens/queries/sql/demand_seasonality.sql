WITH complete AS (
    SELECT * FROM housing_panel WHERE dwelling_scope = 'All' QUALIFY count(new_bonds) OVER (PARTITION BY suburb, year) = 4
), seasons AS (
    SELECT suburb, quarter[7]::INT AS quarter_of_year, count(*) AS full_years, sum(new_bonds)::BIGINT AS new_bonds
    FROM complete GROUP BY ALL
)
SELECT *, 4 * new_bonds / sum(new_bonds) OVER w AS seasonal_index,
    row_number() OVER (w ORDER BY new_bonds DESC, quarter_of_year) = 1 AS is_peak
FROM seasons WINDOW w AS (PARTITION BY suburb) QUALIFY sum(new_bonds) OVER w > 0
