SELECT message_id, song_id, user_id, played_at AS "timestamp", duration_sec, title, artist, genre, mood
FROM feed JOIN songs_metadata USING (song_id)
