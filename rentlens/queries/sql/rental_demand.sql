SELECT *, sum(new_bonds) FILTER (turnover IS NOT NULL) OVER (PARTITION BY quarter)
    / sum(total_bonds) FILTER (turnover IS NOT NULL) OVER (PARTITION BY quarter) AS market_turnover
FROM (
    SELECT suburb, quarter, new_bonds, total_bonds, new_bonds / nullif(total_bonds, 0) AS turnover
    FROM housing_panel WHERE dwelling_scope = 'All'
)
