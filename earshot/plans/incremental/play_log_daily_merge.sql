SELECT played_at::DATE AS play_date, count(*) AS stored_plays, count(*) FILTER (NOT logged) AS added_plays
FROM (
    SELECT user_id, song_id, "timestamp", duration_sec, played_at, bool_or(logged) AS logged
    FROM (SELECT *, true AS logged FROM logs UNION ALL BY NAME SELECT *, false AS logged FROM feed)
    GROUP BY user_id, song_id, "timestamp", duration_sec, played_at
)
GROUP BY play_date
