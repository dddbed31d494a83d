WITH marked AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER in_order + INTERVAL 1800 SECOND, true) AS opens
    FROM logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at)
)
SELECT user_id, min(played_at) AS first_played, max(played_at) AS last_played, count(*) AS play_count,
       count(DISTINCT song_id) AS song_count, coalesce(sum(duration_sec), 0)::BIGINT AS total_sec
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no FROM marked)
GROUP BY user_id, session_no
