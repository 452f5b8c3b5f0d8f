-- The cells of the three bond sheets, each with its column's name and its scrubbed value.
WITH scrubbed AS (
    SELECT *, replace(sheet_name[3:], '-', '_') AS dataset, col_no IN (3, 4) OR col_no BETWEEN 19 AND 39 AS in_table,
        nullif(nullif({{strip: replace(replace(cell_text, '$', ''), ',', '')}}, ''), '-') AS text
    FROM sheet_cells WHERE sheet_name IN ('4 sub-rents', '5 sub-new-bonds', '6 sub-all-bonds')
), names AS (
    SELECT file_name, sheet_name, col_no,
        replace(upper(string_agg(nullif({{strip: cell_text}}, ''), '_' ORDER BY row_no)), ' ', '_') AS header
    FROM scrubbed WHERE row_no BETWEEN 5 AND 7 GROUP BY ALL
)
SELECT *, coalesce(header, '') AS column_name, {{half_even: text}} AS figure
FROM scrubbed LEFT JOIN names USING (file_name, sheet_name, col_no)
