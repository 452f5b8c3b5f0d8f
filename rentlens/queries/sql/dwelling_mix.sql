SELECT *, bonds_held / nullif(sum(bonds_held) OVER (PARTITION BY suburb), 0) AS share,
    rank() OVER (PARTITION BY suburb ORDER BY bonds_held DESC)::INT AS type_rank
FROM (
    SELECT suburb, dwelling_type, sum(total_bonds)::BIGINT AS bonds_held FROM housing_panel
    WHERE dwelling_scope = 'Detailed' AND quarter = '2026-Q1' AND total_bonds IS NOT NULL GROUP BY ALL
)
