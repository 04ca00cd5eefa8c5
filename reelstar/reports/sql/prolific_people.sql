SELECT
  credit_role,
  (row_number() OVER (PARTITION BY credit_role ORDER BY count(*) DESC, nconst))::INTEGER AS place,
  nconst,
  primary_name,
  count(*) AS titles
FROM role_holders
GROUP BY credit_role, nconst, primary_name
QUALIFY place <= 100
