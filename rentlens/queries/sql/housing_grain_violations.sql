WITH repeated AS (
    SELECT suburb, dwelling_type, bedrooms, quarter, count(*) AS row_count,
        count(DISTINCT [median_rent, total_bonds, new_bonds]) AS variants
    FROM fct_housing GROUP BY ALL HAVING count(*) > 1
)
SELECT r.*, count(*) AS list_entries FROM repeated r JOIN stg_suburbs s ON s.suburb = {{title: r.suburb}} GROUP BY ALL
