SELECT year, CASE grouping(sa4_area, sa2_area) WHEN 0 THEN 'area' WHEN 1 THEN 'region' ELSE 'all' END AS place_level,
    CASE grouping(occupation_group_code, occupation_detail_code) WHEN 0 THEN 'detail' WHEN 1 THEN 'group' ELSE 'all' END AS occupation_level,
    sa4_area, sa2_area, occupation_group_code, occupation_detail_code,
    sum(projected_workers)::BIGINT AS workers, count(*) - count(projected_workers) AS missing_counts
FROM stg_occupations GROUP BY year, ROLLUP (sa4_area, sa2_area), ROLLUP (occupation_group_code, occupation_detail_code)
