SELECT field, spelling,
       first(spelling) OVER (
           PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
       ) AS usual_spelling,
       count(*) AS row_count
FROM (
    SELECT unnest(['artist', 'genre', 'mood']) AS field, unnest([artist, genre, mood]) AS spelling
    FROM songs_metadata
)
WHERE spelling IS NOT NULL
GROUP BY field, spelling
QUALIFY spelling <> usual_spelling
