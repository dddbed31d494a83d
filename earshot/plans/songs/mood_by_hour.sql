SELECT weekday, hour_of_day, mood, count(*) AS play_count,
       count(*) / sum(count(*)) OVER (PARTITION BY weekday, hour_of_day) AS share
FROM (SELECT isodow(played_at)::INT AS weekday, hour(played_at)::INT AS hour_of_day, mood FROM plays)
WHERE weekday IS NOT NULL
GROUP BY weekday, hour_of_day, mood
