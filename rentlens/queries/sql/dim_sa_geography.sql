SELECT DISTINCT sa4_area, sa2_area FROM stg_occupations
