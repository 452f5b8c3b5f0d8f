WITH figures AS (
    SELECT measure, suburb, dwelling_type, bedrooms, dwelling_scope, quarter, max(figure) AS figure FROM staged_bonds GROUP BY ALL
), sums AS (
    SELECT measure, suburb, quarter, max(figure) FILTER (dwelling_scope = 'All') AS subtotal,
        coalesce(sum(figure) FILTER (dwelling_scope = 'Detailed'), 0)::BIGINT AS detail_sum
    FROM figures GROUP BY ALL
)
SELECT *, subtotal - detail_sum AS difference FROM sums WHERE subtotal <> detail_sum
