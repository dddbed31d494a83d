WITH states AS (
    SELECT song_id, NULL::TIMESTAMP AS changed_at, [title, artist, genre, mood] AS state FROM starting_catalog
    UNION ALL
    SELECT song_id, changed_at, CASE WHEN change_type = 'upsert' THEN [title, artist, genre, mood] END FROM edits
),
effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY song_id ORDER BY changed_at NULLS FIRST)
)
SELECT song_id, (count(state) OVER in_order)::INT AS version_no,
       state[1] AS title, state[2] AS artist, state[3] AS genre, state[4] AS mood,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM effective
WINDOW in_order AS (PARTITION BY song_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
