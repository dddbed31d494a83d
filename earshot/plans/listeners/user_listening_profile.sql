WITH activity AS (
    SELECT user_id, count(*) AS play_count, count(DISTINCT song_id) AS song_count,
           count(DISTINCT played_at::DATE) AS active_days, count(*) FILTER (hour(played_at) < 5) AS night_plays
    FROM logs
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
genres AS (
    SELECT user_id, genre AS favorite_genre, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS loyalty_score
    FROM plays
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre NULLS LAST) = 1
),
moods AS (
    SELECT user_id, mood AS dominant_mood
    FROM plays
    GROUP BY user_id, mood
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood NULLS LAST) = 1
)
SELECT * FROM activity LEFT JOIN genres USING (user_id) LEFT JOIN moods USING (user_id)
