WITH winners AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY changed_at DESC) = 1
),
songs AS (
    SELECT song_id, genre, mood FROM winners WHERE change_type = 'upsert'
    UNION ALL
    SELECT song_id, genre, mood FROM starting_catalog ANTI JOIN winners USING (song_id)
),
all_plays AS (
    SELECT user_id, song_id, played_at, duration_sec FROM logs
    UNION ALL
    SELECT user_id, song_id, played_at, duration_sec FROM feed
),
cataloged AS (FROM all_plays JOIN songs USING (song_id)),
favorites AS (
    SELECT user_id, genre, count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM cataloged GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, genre NULLS LAST) = 1
),
sad_listeners AS (
    SELECT user_id FROM cataloged WHERE user_id IS NOT NULL GROUP BY user_id, mood
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood NULLS LAST) = 1 AND mood = 'Sad'
),
offers AS (
    SELECT user_id,
           least(3, (SELECT count(*) FROM songs WHERE mood = 'Happy') - count(DISTINCT song_id) FILTER (mood = 'Happy'))
               AS offered
    FROM cataloged SEMI JOIN sad_listeners USING (user_id) GROUP BY user_id
)
SELECT 'user_favorite_genres' AS report, user_id, NULL AS song_id, genre, play_count, NULL::DOUBLE AS value FROM favorites
UNION ALL
SELECT 'genre_loyalty_scores', user_id, NULL, genre, NULL, share FROM favorites WHERE user_id IS NOT NULL AND share > 0.8
UNION ALL
SELECT 'avg_listen_time_per_song', NULL, song_id, NULL, count(*), avg(duration_sec) FROM all_plays GROUP BY song_id
UNION ALL
SELECT 'night_owl_users', user_id, NULL, NULL, count(*), NULL FROM all_plays WHERE hour(played_at) < 5 GROUP BY user_id
UNION ALL
SELECT 'happy_recommendations', user_id, NULL, NULL, NULL, offered FROM offers WHERE offered > 0
UNION ALL
(
    SELECT 'top_songs_this_week', NULL, song_id, NULL, count(*), NULL FROM cataloged
    WHERE played_at >= TIMESTAMP '2025-04-07' GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 10
)
