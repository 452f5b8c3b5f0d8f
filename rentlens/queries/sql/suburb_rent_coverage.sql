WITH rents AS (
    SELECT listed_as, CASE WHEN figure IS NOT NULL THEN quarter END AS known FROM staged_figures WHERE dataset = 'sub_rents'
)
SELECT suburb, count(DISTINCT known) AS quarters_with_rent, min(known) AS first_quarter, max(known) AS last_quarter,
    CASE WHEN count(listed_as) = 0 THEN 'absent' WHEN count(known) = 0 THEN 'suppressed'
        WHEN max(known) < '2026-Q1' THEN 'stale' ELSE 'current' END AS coverage
FROM stg_suburbs LEFT JOIN rents ON listed_as = suburb WHERE suburb IS NOT NULL GROUP BY suburb
