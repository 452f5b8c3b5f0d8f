SELECT *, CASE dataset WHEN 'sub_all_bonds' THEN 'total_bonds' ELSE 'new_bonds' END AS measure
FROM staged_figures WHERE dataset <> 'sub_rents'
