SELECT
  nconst,
  primary_name,
  member AS profession,
  if(max(is_primary) = 1, 'primary', 'secondary') AS standing
FROM gold_bridge_profession
JOIN gold_dim_name USING (name_key)
JOIN gold_fixed_dimensions ON dimension = 'dim_profession' AND member_key = profession_key
GROUP BY ALL
