SELECT table_name, column_name, member, count(*) AS failing_rows FROM required_cells WHERE cell IS NULL GROUP BY ALL
