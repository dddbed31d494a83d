SELECT user_id, count(*) FILTER (is_favorite) AS favorite_plays, count(*) FILTER (NOT is_favorite) AS other_plays,
       avg(duration_sec) FILTER (is_favorite) AS favorite_avg_sec,
       avg(duration_sec) FILTER (NOT is_favorite) AS other_avg_sec
FROM (
    SELECT *, coalesce(list_contains(fav_genres, genre) OR list_contains(fav_moods, mood), false) AS is_favorite
    FROM plays JOIN user_tastes USING (user_id)
)
GROUP BY user_id
