SELECT f.* FROM sheet_figures f JOIN stg_suburbs s ON f.listed_as = s.suburb WHERE is_newest
