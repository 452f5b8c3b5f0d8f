SELECT file_name, sheet_name, row_no, col_no, cell_text,
    CASE WHEN column_name NOT IN (SELECT expected_name FROM expected_columns WHERE col_no >= 19) THEN 'unknown_column'
        WHEN NOT leftmost THEN 'repeated_column'
        WHEN NOT {{is_decimal: text}} THEN 'not_a_number'
        WHEN figure IS NULL THEN 'too_large' END AS reason
FROM table_cells WHERE row_no >= 9 AND col_no >= 19 AND text IS NOT NULL
    AND (NOT leftmost OR figure IS NULL OR column_name NOT IN (SELECT expected_name FROM expected_columns WHERE col_no >= 19))
