SELECT
  strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
  full_date,
  isodow(full_date)::INTEGER AS day_of_week,
  dayname(full_date) AS day_name,
  day(full_date)::INTEGER AS day_of_month,
  dayofyear(full_date)::INTEGER AS day_of_year,
  week(full_date)::INTEGER AS week_number,
  month(full_date)::INTEGER AS month_number,
  monthname(full_date) AS month_name,
  quarter(full_date)::INTEGER AS quarter_number,
  'Q' || quarter(full_date) AS quarter_name,
  year(full_date)::INTEGER AS calendar_year,
  isodow(full_date) >= 6 AS is_weekend
FROM (
  SELECT unnest(generate_series(
    make_date(year(min(recorded_at)), 1, 1),
    make_date(year(max(recorded_at)), 12, 31),
    INTERVAL 1 DAY
  ))::DATE AS full_date
  FROM rating_readings
)
