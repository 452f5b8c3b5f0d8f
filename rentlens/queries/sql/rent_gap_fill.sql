WITH numbered AS (
    SELECT *, 4 * year + quarter[7]::INT AS n, CASE WHEN median_rent IS NOT NULL THEN [n, median_rent] END AS known
    FROM housing_panel
), around AS (
    SELECT *, max(known) OVER (w ROWS UNBOUNDED PRECEDING) AS a,
        min(known) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM numbered WINDOW w AS (PARTITION BY suburb, dwelling_type, bedrooms ORDER BY quarter)
)
SELECT suburb, dwelling_type, bedrooms, quarter,
    CASE WHEN b[1] > a[1] THEN a[2] + (b[2] - a[2]) * (n - a[1]) / (b[1] - a[1]) ELSE a[2] END AS filled_rent,
    CASE WHEN known IS NOT NULL THEN 'observed' WHEN a IS NULL THEN 'missing' WHEN b IS NULL THEN 'carried'
        ELSE 'interpolated' END AS method,
    (n - a[1])::INT AS quarters_since
FROM around
