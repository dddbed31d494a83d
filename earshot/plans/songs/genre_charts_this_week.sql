SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, song_id, title, artist)::INT AS rank,
       song_id, title, artist, count(*) AS play_count
FROM plays
WHERE genre IS NOT NULL AND played_at >= TIMESTAMP '2025-03-31'
GROUP BY genre, song_id, title, artist
QUALIFY rank <= 10
