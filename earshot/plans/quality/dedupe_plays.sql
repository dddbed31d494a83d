SELECT user_id, song_id, "timestamp", duration_sec, count(*) AS copies
FROM listening_logs
GROUP BY ALL
HAVING count(*) > 1
