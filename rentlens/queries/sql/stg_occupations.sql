SELECT * EXCLUDE (age) FROM occupation_figures WHERE age = 1
