WITH states AS (
    SELECT song_id, TIMESTAMP '0001-01-01' AS changed_at, 'upsert' AS change_type, genre FROM starting_catalog
    UNION ALL
    SELECT song_id, changed_at, change_type, genre FROM edits
)
SELECT played_at::DATE AS play_date, genre, count(*) AS play_count
FROM logs ASOF JOIN states ON logs.song_id = states.song_id AND played_at >= changed_at
WHERE change_type = 'upsert'
GROUP BY ALL
