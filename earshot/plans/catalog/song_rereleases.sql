WITH named AS (
    SELECT song_id, nfc_normalize(lower(trim(title, ' '))) AS title, nfc_normalize(lower(trim(artist, ' '))) AS artist,
           (SELECT count(*) FROM listening_logs WHERE song_id = songs.song_id) AS play_count
    FROM starting_catalog songs
)
SELECT song_id, first_value(song_id) OVER (alike ORDER BY play_count DESC, song_id) AS main_song_id, play_count,
       count(*) OVER alike AS group_size, (sum(play_count) OVER alike)::BIGINT AS group_plays
FROM named
WHERE title <> '' AND artist <> ''
WINDOW alike AS (PARTITION BY title, artist)
QUALIFY group_size > 1
