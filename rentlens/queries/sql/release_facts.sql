-- The published quarters of the housing fact as it stood at each rent release.
WITH runs AS (SELECT DISTINCT snapshot_ts AS run FROM sub_rents),
sheets AS (SELECT run, dataset, max(snapshot_ts) AS snapshot_ts FROM runs JOIN sheet_rows ON snapshot_ts <= run GROUP BY ALL),
lists AS (
    SELECT run, {{title: suburb_name}} AS suburb FROM runs JOIN raw_suburbs ON snapshot_ts <= run
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY run)
), keyed AS (
    SELECT sheets.run, f.*, coalesce(bedrooms, -1) AS rooms
    FROM sheet_figures f JOIN sheets USING (dataset, snapshot_ts)
    JOIN lists ON lists.run = sheets.run AND lists.suburb = f.listed_as
    WHERE last_day(quarter_date + INTERVAL 2 MONTH) < sheets.run::DATE
)
SELECT suburb, dwelling_type, r.bedrooms, r.dwelling_scope, quarter, r.quarter_date, year(r.quarter_date) AS year,
    r.figure AS median_rent, held.figure AS total_bonds, lodged.figure AS new_bonds, run AS snapshot_ts
FROM (FROM keyed WHERE dataset = 'sub_rents') r
LEFT JOIN (FROM keyed WHERE dataset = 'sub_all_bonds') held USING (run, suburb, dwelling_type, rooms, quarter)
LEFT JOIN (FROM keyed WHERE dataset = 'sub_new_bonds') lodged USING (run, suburb, dwelling_type, rooms, quarter)
LEFT JOIN lists USING (run, suburb)
