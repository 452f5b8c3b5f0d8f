SELECT file_name, dataset, row_no,
    max(text) FILTER (leftmost AND column_name = 'SUBURB') AS suburb,
    max(text) FILTER (leftmost AND column_name = 'DWELLING') AS dwelling,
    {{quarter_columns: CASE WHEN leftmost THEN figure END}}
FROM table_cells WHERE row_no >= 9 AND cell_text IS NOT NULL GROUP BY ALL
