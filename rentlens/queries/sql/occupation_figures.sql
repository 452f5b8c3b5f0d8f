-- All snapshots, cleaned and long; age 1 is the newest.
WITH named AS (
    SELECT dense_rank() OVER (ORDER BY snapshot_ts DESC) AS age,
        {{title: sa4_name}} AS sa4_area,
        {{title: regexp_replace(sa2_name, '\s*\(Qld\)', '', 'g')}} AS sa2_area,
        trim(code_1, ' ') AS occupation_group_code, {{title: name_1}} AS occupation_group,
        trim(code_2, ' ') AS occupation_detail_code, {{title: name_2}} AS occupation_detail,
        [sc2_2021, sc2_2026, sc2_2031, sc2_2036] AS counts
    FROM raw_occupations
)
SELECT * EXCLUDE (counts, workers), {{half_away: trim(workers, ' ')}} AS projected_workers
FROM (SELECT *, unnest([2021, 2026, 2031, 2036])::BIGINT AS year, unnest(counts) AS workers FROM named)
