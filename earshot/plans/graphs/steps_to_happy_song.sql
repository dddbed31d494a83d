WITH RECURSIVE reached(song_id, step_count, next_song_id) USING KEY (song_id) AS (
    SELECT DISTINCT song_id, 0, NULL::VARCHAR FROM songs_metadata WHERE song_id IS NOT NULL AND mood = 'Happy'
    UNION ALL
    SELECT t.song_id, min(r.step_count) + 1, min(r.song_id)
    FROM transitions t JOIN reached r ON r.song_id = t.next_song_id
    WHERE transition_count >= 2 AND t.song_id NOT IN (SELECT song_id FROM recurring.reached)
    GROUP BY t.song_id
)
SELECT * FROM reached
