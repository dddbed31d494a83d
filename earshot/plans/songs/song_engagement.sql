SELECT song_id, count(*) AS play_count, avg((duration_sec < 30)::INT) AS skip_rate,
       median(duration_sec::DOUBLE) AS median_sec, count(DISTINCT user_id) AS listener_count,
       count(DISTINCT user_id) FILTER (own_plays > 1) AS repeat_listeners
FROM (
    SELECT *, count(*) OVER (PARTITION BY song_id, user_id) AS own_plays
    FROM listening_logs
    WHERE song_id IS NOT NULL AND duration_sec >= 0
)
GROUP BY song_id
