SELECT nullif(user_id, '') AS user_id, nullif(song_id, '') AS song_id,
       CASE WHEN played_at IS NOT NULL THEN "timestamp" END AS "timestamp", duration_sec
FROM feed
