SELECT song_id, avg(duration_sec) AS avg_duration_sec, count(*) AS play_count
FROM (SELECT * FROM listening_logs UNION ALL BY NAME SELECT * FROM play_feed)
GROUP BY song_id
