SELECT artist, count(*) AS play_count, count(DISTINCT user_id) AS listener_count, count(DISTINCT song_id) AS song_count,
       coalesce(sum(duration_sec), 0)::BIGINT AS total_sec,
       first(song_id ORDER BY song_plays DESC, song_id) AS top_song_id
FROM (SELECT *, count(*) OVER (PARTITION BY artist, song_id) AS song_plays FROM plays)
GROUP BY artist
