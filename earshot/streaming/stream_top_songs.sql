SELECT chart_end, row_number() OVER (PARTITION BY chart_end ORDER BY count(*) DESC, song_id)::INT AS rank,
       song_id, count(*) AS play_count
FROM (
    SELECT song_id, time_bucket(INTERVAL 6 HOUR, played_at) + to_hours(unnest([6, 12, 18, 24])) AS chart_end
    FROM on_time_feed
    WHERE song_id IS NOT NULL
)
GROUP BY chart_end, song_id
QUALIFY rank <= 10
