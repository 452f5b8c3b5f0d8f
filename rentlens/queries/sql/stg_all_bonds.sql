SELECT suburb, dwelling_type, bedrooms, dwelling_scope, quarter, figure AS total_bonds
FROM staged_figures WHERE dataset = 'sub_all_bonds'
