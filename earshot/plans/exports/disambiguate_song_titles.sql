SELECT song_id, title,
       CASE WHEN place = min(place) OVER (PARTITION BY title) THEN title ELSE title || ' ' || place END AS display_title
FROM (
    SELECT song_id, min(title) AS title, row_number() OVER (ORDER BY song_id) - 1 AS place
    FROM songs_metadata
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
