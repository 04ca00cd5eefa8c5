SELECT
  count(*) AS checked_rows,
  count(*) FILTER (region_code NOT IN ('Unknown', upper(region_code))) AS regions_not_upper,
  count(*) FILTER (language_code NOT IN ('Unknown', lower(language_code))) AS languages_not_lower
FROM silver_title_akas
