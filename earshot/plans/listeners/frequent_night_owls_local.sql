SELECT user_id, count(DISTINCT clock::DATE) FILTER (hour(clock) < 5) AS night_count,
       count(*) FILTER (hour(clock) < 5) AS night_plays, night_plays / count(*) AS night_share
FROM (SELECT user_id, timezone('America/New_York', timezone('UTC', played_at)) AS clock FROM logs)
WHERE user_id IS NOT NULL AND clock IS NOT NULL
GROUP BY user_id
HAVING night_count >= 3
