WITH favorites AS (
    SELECT user_id, genre
    FROM plays
    WHERE user_id IS NOT NULL AND genre IS NOT NULL
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id)::INT AS rank,
       song_id, genre, play_count
FROM favorites
JOIN (SELECT genre, song_id, count(*) AS play_count FROM plays GROUP BY ALL) USING (genre)
ANTI JOIN heard USING (user_id, song_id)
QUALIFY rank <= 3
