SELECT user_id, song_id, count(*) AS play_count, coalesce(sum(duration_sec), 0)::BIGINT AS total_sec,
       min(played_at) AS first_played, max(played_at) AS last_played
FROM logs
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY user_id, song_id
