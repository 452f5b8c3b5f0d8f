SELECT suburb, v.median_rent, gap_pct, year_change_pct, turnover, g.total_bonds, growth_pct,
    m.dwelling_type AS top_dwelling_type, m.share AS top_type_share
FROM (SELECT DISTINCT suburb FROM housing_panel)
LEFT JOIN rent_vs_market v USING (suburb)
LEFT JOIN (FROM rent_trend WHERE quarter = '2026-Q1' AND dwelling_type = 'All Dwellings') t USING (suburb)
LEFT JOIN (FROM rental_demand WHERE quarter = '2026-Q1') d USING (suburb)
LEFT JOIN (FROM market_growth WHERE quarter = '2026-Q1') g USING (suburb)
LEFT JOIN (SELECT DISTINCT ON (suburb) * FROM dwelling_mix ORDER BY suburb, type_rank, dwelling_type) m USING (suburb)
