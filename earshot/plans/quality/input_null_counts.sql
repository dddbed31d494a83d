WITH cells AS (
    SELECT 'listening_logs' AS table_name, count(*) AS row_count,
           unnest(['user_id', 'song_id', 'timestamp', 'duration_sec']) AS column_name,
           unnest([count(user_id), count(song_id), count("timestamp"), count(duration_sec)]) AS filled,
           unnest([0, 0, count("timestamp") - count(played_at), 0]) AS unparsed_count
    FROM logs
    UNION ALL
    SELECT 'songs_metadata', count(*),
           unnest(['song_id', 'title', 'artist', 'genre', 'mood']),
           unnest([count(song_id), count(title), count(artist), count(genre), count(mood)]),
           0
    FROM songs_metadata
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, unparsed_count
FROM cells
