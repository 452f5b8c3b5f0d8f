SELECT suburb, dwelling_type, bedrooms, dwelling_scope, quarter, figure AS new_bonds
FROM staged_figures WHERE dataset = 'sub_new_bonds'
