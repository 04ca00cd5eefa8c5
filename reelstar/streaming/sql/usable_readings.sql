SELECT *
FROM clean_readings
WHERE recorded_at IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL
