WITH paid AS (
    SELECT date_trunc('month', played_at)::DATE AS month_start, user_id, artist
    FROM (SELECT DISTINCT * FROM logs WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND duration_sec >= 30)
    JOIN (SELECT song_id, min(artist) AS artist FROM songs_metadata WHERE artist IS NOT NULL GROUP BY ALL) USING (song_id)
    ANTI JOIN (FROM account_labels WHERE is_automated) USING (user_id)
),
weighed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month_start, user_id) AS part,
           count(*) OVER whole_month AS all_plays, count(DISTINCT user_id) OVER whole_month AS listeners
    FROM paid
    WINDOW whole_month AS (PARTITION BY month_start)
)
SELECT month_start, artist, count(*) AS play_count,
       count(*) / all_plays AS pooled_share, sum(part) / listeners AS listener_share
FROM weighed
GROUP BY month_start, artist, all_plays, listeners
