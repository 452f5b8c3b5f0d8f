SELECT suburb, dwelling_type, bedrooms, dwelling_scope, quarter, quarter_date, figure AS median_rent
FROM staged_figures WHERE dataset = 'sub_rents'
