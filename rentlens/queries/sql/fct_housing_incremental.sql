SELECT * FROM release_facts QUALIFY snapshot_ts = min(snapshot_ts) OVER (PARTITION BY quarter)
