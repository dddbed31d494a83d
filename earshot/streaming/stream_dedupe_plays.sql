SELECT DISTINCT user_id, song_id, played_at, duration_sec
FROM feed
WHERE received_at BETWEEN played_at AND played_at + INTERVAL 7 DAY
