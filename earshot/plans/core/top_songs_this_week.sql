SELECT song_id, title, artist, count(*) AS play_count
FROM plays
WHERE played_at >= TIMESTAMP '2025-03-31'
GROUP BY ALL
ORDER BY play_count DESC, song_id, title NULLS LAST, artist NULLS LAST
LIMIT 10
