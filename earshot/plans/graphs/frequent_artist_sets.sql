WITH RECURSIVE fans AS (
    SELECT user_id, artist
    FROM plays
    WHERE user_id IS NOT NULL AND artist IS NOT NULL
    GROUP BY user_id, artist
    HAVING count(DISTINCT song_id) >= 3
),
members AS (
    SELECT user_id, [artist] AS artists FROM fans
    UNION ALL
    SELECT user_id, list_append(artists, artist)
    FROM members JOIN fans USING (user_id)
    WHERE artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= 10
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS fan_count
FROM members
WHERE len(artists) > 1
GROUP BY artists
