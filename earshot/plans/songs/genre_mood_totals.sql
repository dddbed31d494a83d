SELECT ['genre_mood', 'genre', 'mood', 'all'][grouping(genre, mood) + 1] AS grain, genre, mood,
       count(*) AS play_count, count(DISTINCT user_id) AS listener_count, avg(duration_sec) AS avg_duration_sec
FROM plays
GROUP BY CUBE (genre, mood)
HAVING count(*) > 0
