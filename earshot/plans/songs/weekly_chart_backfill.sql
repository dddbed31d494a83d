WITH charts AS (
    SELECT chart_date, row_number() OVER (PARTITION BY chart_date ORDER BY count(*) DESC, song_id)::INT AS rank,
           song_id, count(*) AS play_count
    FROM (SELECT DATE '2025-03-03' + later::INT AS chart_date FROM range(36) days(later))
    JOIN plays ON played_at::DATE BETWEEN chart_date - 7 AND chart_date - 1
    GROUP BY chart_date, song_id
    QUALIFY rank <= 10
)
SELECT today.*, yesterday.rank AS previous_rank
FROM charts today
LEFT JOIN charts yesterday ON yesterday.song_id = today.song_id AND yesterday.chart_date + 1 = today.chart_date
