SELECT suburb, dwelling_type, bedrooms, quarter, median_rent, total_bonds, new_bonds,
    count(snapshot_ts) AS stored_rows, count(*) - count(snapshot_ts) AS rebuilt_rows
FROM (SELECT * FROM fct_housing_incremental UNION ALL BY NAME SELECT * FROM fct_housing)
GROUP BY ALL HAVING stored_rows <> rebuilt_rows
