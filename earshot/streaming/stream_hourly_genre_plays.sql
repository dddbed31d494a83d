SELECT date_trunc('hour', played_at) AS hour_start, genre, count(*) AS play_count,
       coalesce(sum(duration_sec), 0)::BIGINT AS total_sec
FROM on_time_feed JOIN songs_metadata USING (song_id)
GROUP BY hour_start, genre
