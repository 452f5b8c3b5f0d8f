SELECT {{title: suburb_name}} AS suburb, longitude, latitude
FROM raw_suburbs
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM raw_suburbs)
