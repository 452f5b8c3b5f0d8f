SELECT file_name, sheet_name, col_no, coalesce(header, '') AS column_name, expected_name,
    coalesce(header, '') = expected_name AS as_expected
FROM (SELECT DISTINCT file_name, sheet_name FROM named_cells) CROSS JOIN expected_columns
LEFT JOIN (SELECT DISTINCT file_name, sheet_name, col_no, header FROM named_cells) USING (file_name, sheet_name, col_no)
