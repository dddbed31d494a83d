SELECT song_id, avg(duration_sec) AS avg_duration_sec, count(*) AS play_count
FROM listening_logs
GROUP BY song_id
