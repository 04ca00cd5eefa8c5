WITH closings AS (
  SELECT *, date_trunc('week', recorded_at)::DATE + 6 AS sunday
  FROM usable_readings SEMI JOIN title_history_merge USING (tconst)
  QUALIFY row_number() OVER (
    PARTITION BY tconst, sunday
    ORDER BY recorded_at DESC, received_at DESC, num_votes DESC, average_rating DESC
  ) = 1
),
weeks AS (
  SELECT
    tconst,
    unnest(generate_series(
      min(sunday), (SELECT max(sunday) FROM closings), INTERVAL 7 DAY
    ))::DATE AS sunday
  FROM closings
  GROUP BY tconst
)
SELECT
  w.tconst,
  strftime(w.sunday, '%Y%m%d')::INTEGER AS date_key,
  title_key,
  average_rating,
  num_votes,
  num_votes::BIGINT - lag(num_votes) OVER (PARTITION BY w.tconst ORDER BY w.sunday) AS votes_gained,
  c.sunday < w.sunday AS carried_forward
FROM weeks w
ASOF JOIN closings c ON c.tconst = w.tconst AND c.sunday <= w.sunday
LEFT JOIN title_history_merge v
  ON v.tconst = w.tconst
  AND effective_date::TIMESTAMP < w.sunday + 1 AND end_date::TIMESTAMP >= w.sunday + 1
