SELECT song_id, count(*) AS row_count, count(DISTINCT (title, artist, genre, mood)) AS version_count,
       (count(*) - 1) * (SELECT count(*) FROM listening_logs l WHERE l.song_id = s.song_id) AS extra_plays
FROM songs_metadata s
WHERE song_id IS NOT NULL
GROUP BY song_id
HAVING count(*) > 1
