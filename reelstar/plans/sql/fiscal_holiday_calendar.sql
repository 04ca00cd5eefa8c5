SELECT
  date_key,
  holiday_name IS NOT NULL AS is_holiday,
  holiday_name,
  calendar_year + (month_number >= 4)::INTEGER AS fiscal_year,
  (month_number + 8) % 12 // 3 + 1 AS fiscal_quarter,
  (month_number + 8) % 12 + 1 AS fiscal_period
FROM date_dimension
LEFT JOIN (
  VALUES (20231225, 'Winter Feast'), (20240101, 'New Year'), (20240329, 'Spring Day')
) holidays(date_key, holiday_name) USING (date_key)
