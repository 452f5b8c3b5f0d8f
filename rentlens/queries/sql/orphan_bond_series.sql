SELECT measure, suburb, dwelling_type, bedrooms, count(*) AS lost_rows, count(figure) AS lost_figures,
    (sum(figure) FILTER (quarter = '2026-Q1'))::BIGINT AS latest_bonds
FROM staged_bonds b
WHERE NOT EXISTS (
    SELECT 1 FROM stg_rents r
    WHERE r.suburb = b.suburb AND r.dwelling_type = b.dwelling_type AND r.quarter = b.quarter
        AND coalesce(r.bedrooms, -1) = coalesce(b.bedrooms, -1)
)
GROUP BY ALL
