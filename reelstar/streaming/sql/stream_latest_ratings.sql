SELECT tconst, average_rating, num_votes, recorded_at
FROM (SELECT * FROM usable_readings UNION ALL BY NAME SELECT * FROM silver_title_ratings)
QUALIFY row_number() OVER (
  PARTITION BY tconst
  ORDER BY recorded_at DESC NULLS LAST, received_at DESC, num_votes DESC, average_rating DESC
) = 1
