-- All snapshots of the three bond sheets.
SELECT *, snapshot_ts = max(snapshot_ts) OVER (PARTITION BY dataset) AS is_newest
FROM (
    SELECT 'sub_rents' AS dataset, * FROM sub_rents
    UNION ALL BY NAME SELECT 'sub_all_bonds' AS dataset, * FROM sub_all_bonds
    UNION ALL BY NAME SELECT 'sub_new_bonds' AS dataset, * FROM sub_new_bonds
)
