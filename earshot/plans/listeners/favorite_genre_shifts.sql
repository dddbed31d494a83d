WITH favorites AS (
    SELECT user_id, week_start, genre, count(*) AS play_count
    FROM (SELECT *, date_trunc('week', played_at)::DATE AS week_start FROM plays)
    WHERE user_id IS NOT NULL AND genre IS NOT NULL AND played_at IS NOT NULL
    GROUP BY user_id, week_start, genre
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY play_count DESC, genre) = 1
)
SELECT later.user_id, later.week_start, earlier.genre AS previous_genre, later.genre, later.play_count
FROM favorites later
JOIN favorites earlier ON earlier.user_id = later.user_id AND earlier.week_start + 7 = later.week_start
WHERE earlier.genre <> later.genre
