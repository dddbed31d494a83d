SELECT user_id, genre, count(*) AS play_count, (sum(count(*)) OVER listener)::BIGINT AS total_plays,
       play_count / total_plays AS share, play_count = max(count(*)) OVER listener AS is_favorite
FROM plays
WHERE user_id IS NOT NULL
GROUP BY user_id, genre
WINDOW listener AS (PARTITION BY user_id)
