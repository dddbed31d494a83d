WITH winners AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY changed_at DESC) = 1
)
SELECT song_id, title, artist, genre, mood, change_id AS last_change_id FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT *, NULL FROM starting_catalog ANTI JOIN winners USING (song_id)
