WITH old_rows AS (SELECT DISTINCT * FROM songs_metadata),
new_rows AS (SELECT DISTINCT * FROM delivered_songs),
differing AS (
    SELECT DISTINCT song_id FROM ((FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows))
    WHERE song_id IS NOT NULL
),
sized AS (
    SELECT song_id,
           (SELECT count(*) FROM old_rows o WHERE o.song_id = d.song_id) AS old_versions,
           (SELECT count(*) FROM new_rows n WHERE n.song_id = d.song_id) AS new_versions
    FROM differing d
)
SELECT song_id,
       CASE WHEN old_versions = 0 THEN 'added' WHEN new_versions = 0 THEN 'removed' ELSE 'changed' END AS status,
       old_versions, new_versions
FROM sized
