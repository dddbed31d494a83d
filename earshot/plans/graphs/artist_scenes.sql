WITH RECURSIVE audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS listeners
    FROM (SELECT DISTINCT user_id, artist FROM plays WHERE user_id IS NOT NULL AND artist IS NOT NULL)
),
closest AS (
    SELECT a.artist, b.artist AS other
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.listeners, b.listeners
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (
        PARTITION BY a.artist ORDER BY count(*) / (a.listeners + b.listeners - count(*)) DESC, b.artist
    ) <= 3
),
links AS (SELECT artist, other FROM closest INTERSECT SELECT other, artist FROM closest),
connected AS (
    SELECT artist, artist AS member FROM audiences
    UNION
    SELECT connected.artist, other FROM connected JOIN links ON links.artist = member
)
SELECT artist, min(member) AS scene, count(*) AS scene_size FROM connected GROUP BY artist
