SELECT DISTINCT COLUMNS('^occupation_') FROM stg_occupations
