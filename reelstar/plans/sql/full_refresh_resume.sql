SELECT *, if(layer = 'gold' OR table_name = 'silver_title_principals', 2, 1) AS attempt
FROM full_refresh
