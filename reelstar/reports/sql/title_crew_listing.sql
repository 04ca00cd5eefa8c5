SELECT tconst, primary_title, ['director', 'writer'][crew_key] AS crew_role, nconst, primary_name
FROM gold_bridge_title_crew
JOIN gold_dim_title USING (title_key)
JOIN gold_dim_name USING (name_key)
