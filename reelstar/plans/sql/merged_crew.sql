SELECT title_key, crew_key, name_key
FROM listed_crew JOIN current_titles USING (tconst) JOIN name_upsert USING (nconst)
