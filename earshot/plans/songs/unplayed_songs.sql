SELECT DISTINCT *
FROM songs_metadata ANTI JOIN listening_logs USING (song_id)
WHERE song_id IS NOT NULL
