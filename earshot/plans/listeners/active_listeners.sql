WITH active AS (
    SELECT user_id, played_at::DATE AS day, min(played_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
)
SELECT play_date,
       count(DISTINCT user_id) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_30d,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN (SELECT DISTINCT * FROM active) ON day BETWEEN play_date - 29 AND play_date
GROUP BY play_date
