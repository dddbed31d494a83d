SELECT kind, source_id, row_number() OVER (PARTITION BY kind ORDER BY source_id) AS id_number,
       printf('%s%04d', upper(kind[1]), id_number) AS padded_id
FROM (SELECT 'user' AS kind, user_id AS source_id FROM listening_logs UNION SELECT 'song', song_id FROM songs_metadata)
WHERE source_id IS NOT NULL
