SELECT season_number, count(*) AS episode_count
FROM gold_fact_episodes
WHERE season_number > 0
GROUP BY season_number
ORDER BY season_number
LIMIT 10
