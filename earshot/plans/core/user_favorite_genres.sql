SELECT user_id, genre, count(*) AS play_count
FROM plays
GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, genre NULLS LAST) = 1
