-- Each genre of each title once.
SELECT title_key, member AS genre_name, min(genre_order) AS genre_order, count(*) AS links
FROM gold_bridge_title_genre
JOIN gold_fixed_dimensions ON dimension = 'dim_genre' AND member_key = genre_key
GROUP BY ALL
