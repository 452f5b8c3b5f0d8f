SELECT *, col_no = min(col_no) OVER (PARTITION BY file_name, sheet_name, column_name) AS leftmost
FROM named_cells WHERE in_table
