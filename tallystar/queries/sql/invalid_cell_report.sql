SELECT * EXCLUDE (lacking) FROM {{delivered_cells}} WHERE lacking = 0 AND problem IS NOT NULL
