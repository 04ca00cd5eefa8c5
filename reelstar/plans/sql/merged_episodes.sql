SELECT t.title_key, s.title_key AS series_title_key
FROM silver_title_episode e
JOIN current_titles t ON t.tconst = e.tconst
JOIN current_titles s ON s.tconst = e.parent_tconst
