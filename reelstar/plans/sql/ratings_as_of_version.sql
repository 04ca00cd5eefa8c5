SELECT
  r.tconst, recorded_at, average_rating, num_votes,
  title_key, title_type, is_adult, release_year, runtime_minutes
FROM clean_readings r
LEFT JOIN title_history_merge v
  ON v.tconst = r.tconst
  AND effective_date::TIMESTAMP <= recorded_at AND recorded_at < end_date::TIMESTAMP
