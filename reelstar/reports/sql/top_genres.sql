SELECT
  (row_number() OVER (ORDER BY sum(links) DESC, genre_name))::INTEGER AS place,
  genre_name,
  sum(links)::BIGINT AS link_count
FROM genre_links
GROUP BY genre_name
QUALIFY place <= 10
