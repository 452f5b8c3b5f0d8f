WITH periods AS (
    SELECT * FROM named_cells WHERE col_no >= 5 AND regexp_full_match(column_name, '(MAR|JUN|SEP|DEC)_[0-9]{4}')
    QUALIFY col_no = min(col_no) OVER (PARTITION BY file_name, sheet_name, column_name)
)
SELECT file_name, dataset, row_no, suburb, dwelling, {{quarter: column_name}} AS quarter, figure
FROM sheet_tables JOIN periods USING (file_name, dataset, row_no) WHERE figure IS NOT NULL
