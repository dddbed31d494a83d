SELECT row_number() OVER (ORDER BY plays_this_week - plays_last_week DESC, song_id)::INT AS rank, *,
       (plays_this_week - plays_last_week) / nullif(plays_last_week, 0) AS growth
FROM (
    SELECT song_id,
           count(*) FILTER (played_at::DATE BETWEEN '2025-03-31' AND '2025-04-06') AS plays_this_week,
           count(*) FILTER (played_at::DATE BETWEEN '2025-03-24' AND '2025-03-30') AS plays_last_week
    FROM logs
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
WHERE plays_this_week > plays_last_week
QUALIFY rank <= 100
