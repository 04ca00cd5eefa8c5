SELECT
  title_type,
  audience,
  count(*) AS titles,
  count(*) / sum(count(*)) OVER (PARTITION BY title_type) AS share_of_type
FROM title_audiences
GROUP BY title_type, audience
