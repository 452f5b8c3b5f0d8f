SELECT *, total_bonds - bonds_year_ago AS growth, 100 * growth / nullif(bonds_year_ago, 0) AS growth_pct
FROM (
    SELECT suburb, quarter, total_bonds, lag(total_bonds, 4) OVER (PARTITION BY suburb ORDER BY quarter) AS bonds_year_ago
    FROM housing_panel WHERE dwelling_scope = 'All'
)
