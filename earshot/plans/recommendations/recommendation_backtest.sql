WITH history AS (
    SELECT * FROM plays WHERE user_id IS NOT NULL AND mood IS NOT NULL AND played_at < TIMESTAMP '2025-03-31'
),
later AS (
    SELECT DISTINCT user_id, song_id, true AS hit
    FROM plays
    WHERE mood IS NOT NULL AND played_at >= TIMESTAMP '2025-03-31'
),
listeners AS (
    SELECT user_id, mood AS from_mood
    FROM history
    GROUP BY user_id, mood
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood) = 1
),
offers AS (
    SELECT *
    FROM (SELECT * FROM listeners, (SELECT mood AS to_mood, song_id, count(*) AS play_count FROM history GROUP BY ALL))
    ANTI JOIN history USING (user_id, song_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, to_mood ORDER BY play_count DESC, song_id) <= 3
)
SELECT from_mood, to_mood, count(DISTINCT user_id) AS user_count, count(DISTINCT user_id) FILTER (hit) AS hit_users,
       hit_users / user_count AS hit_rate
FROM offers LEFT JOIN later USING (user_id, song_id)
GROUP BY from_mood, to_mood
