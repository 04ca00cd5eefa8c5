SELECT * FROM star_keys ANTI JOIN limit_violations USING (table_name, row_key)
