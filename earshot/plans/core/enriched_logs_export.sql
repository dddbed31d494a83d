SELECT song_id, user_id, played_at AS "timestamp", duration_sec, title, artist, genre, mood
FROM plays
