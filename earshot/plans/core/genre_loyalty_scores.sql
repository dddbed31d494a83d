SELECT user_id, genre, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS loyalty_score
FROM plays
WHERE user_id IS NOT NULL
GROUP BY user_id, genre
QUALIFY loyalty_score > 0.8
