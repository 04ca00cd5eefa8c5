SELECT
  row_number() OVER (ORDER BY name_key, place, member_key) AS title_profession_key,
  member_key AS profession_key,
  name_key,
  (place = 1)::INTEGER AS is_primary
FROM listed_professions
JOIN gold_dim_name USING (nconst)
JOIN gold_fixed_dimensions ON dimension = 'dim_profession' AND member = profession
WHERE primary_profession <> 'Unknown'
