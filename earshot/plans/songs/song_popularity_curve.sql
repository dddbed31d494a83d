SELECT song_id, play_count, row_number() OVER by_plays AS rank,
       sum(play_count) OVER by_plays / nullif(sum(play_count) OVER (), 0) AS cumulative_share
FROM (
    SELECT s.song_id, count(l.song_id) AS play_count
    FROM (SELECT DISTINCT song_id FROM songs_metadata WHERE song_id IS NOT NULL) s
    LEFT JOIN listening_logs l ON l.song_id = s.song_id
    GROUP BY s.song_id
)
WINDOW by_plays AS (ORDER BY play_count DESC, song_id)
