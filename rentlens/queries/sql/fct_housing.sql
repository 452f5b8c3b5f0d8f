WITH keyed AS (SELECT *, coalesce(bedrooms, -1) AS rooms FROM staged_figures)
SELECT suburb, dwelling_type, r.bedrooms, r.dwelling_scope, quarter, r.quarter_date, year(r.quarter_date) AS year,
    r.figure AS median_rent, held.figure AS total_bonds, lodged.figure AS new_bonds
FROM (FROM keyed WHERE dataset = 'sub_rents') r
LEFT JOIN (FROM keyed WHERE dataset = 'sub_all_bonds') held USING (suburb, dwelling_type, rooms, quarter)
LEFT JOIN (FROM keyed WHERE dataset = 'sub_new_bonds') lodged USING (suburb, dwelling_type, rooms, quarter)
LEFT JOIN stg_suburbs USING (suburb)
