SELECT user_id, count(*) AS night_plays
FROM logs
WHERE hour(played_at) < 5
GROUP BY user_id
