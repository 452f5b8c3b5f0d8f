SELECT *, median_rent - market_rent AS gap, 100 * (median_rent - market_rent) / market_rent AS gap_pct
FROM (
    SELECT suburb, quarter, median_rent, avg(median_rent) OVER () AS market_rent
    FROM housing_panel WHERE dwelling_scope = 'All' AND quarter = '2026-Q1'
)
