WITH releases AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS number FROM (SELECT DISTINCT snapshot_ts FROM sub_rents)
), figures AS (
    SELECT suburb, dwelling, {{quarter: period}} AS quarter, snapshot_ts, max(rent) AS median_rent
    FROM sub_rents UNPIVOT (rent FOR period IN (COLUMNS('^..._20..$')))
    WHERE suburb IS NOT NULL AND dwelling IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY suburb, dwelling, quarter, median_rent ORDER BY number) AS island
    FROM figures JOIN releases USING (snapshot_ts)
), spans AS (
    SELECT suburb, dwelling, quarter, median_rent, island, min(snapshot_ts) AS valid_from, max(number) + 1 AS number
    FROM islands GROUP BY ALL
)
SELECT suburb, dwelling, quarter,
    row_number() OVER (PARTITION BY suburb, dwelling, quarter ORDER BY valid_from)::INT AS version,
    median_rent, valid_from, snapshot_ts AS valid_to
FROM spans LEFT JOIN releases USING (number)
