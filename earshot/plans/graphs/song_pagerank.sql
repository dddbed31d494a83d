WITH RECURSIVE links AS (
    SELECT song_id, next_song_id, transition_count / sum(transition_count) OVER (PARTITION BY song_id) AS share
    FROM transitions
),
nodes AS (
    SELECT song_id, count(*) OVER () AS n FROM (SELECT song_id FROM links UNION SELECT next_song_id FROM links)
),
scores AS (
    SELECT 0 AS iteration, song_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM scores), song_id,
           0.15 / n + 0.85 * (
               coalesce(inflow, 0) + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN links USING (song_id)) / n
           )
    FROM nodes
    LEFT JOIN (
        SELECT next_song_id AS song_id, sum(score * share) AS inflow FROM scores JOIN links USING (song_id) GROUP BY 1
    ) USING (song_id)
    WHERE (SELECT max(iteration) FROM scores) < 20
)
SELECT song_id, score FROM scores WHERE iteration = 20
