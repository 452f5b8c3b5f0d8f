SELECT * FROM (SELECT DISTINCT suburb FROM stg_rents) LEFT JOIN stg_suburbs USING (suburb)
