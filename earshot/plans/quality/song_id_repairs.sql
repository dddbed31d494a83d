SELECT stray.song_id AS logged_id, min(cataloged.song_id) AS song_id, play_count
FROM (
    SELECT song_id, count(*) AS play_count FROM listening_logs ANTI JOIN songs_metadata USING (song_id) GROUP BY ALL
) stray
JOIN songs_metadata cataloged ON lower(trim(stray.song_id, ' ')) = lower(trim(cataloged.song_id, ' '))
GROUP BY stray.song_id, play_count
HAVING count(DISTINCT cataloged.song_id) = 1
