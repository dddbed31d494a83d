SELECT song_id, count(*) AS play_count, count(DISTINCT user_id) AS listener_count
FROM listening_logs ANTI JOIN songs_metadata USING (song_id)
GROUP BY song_id
