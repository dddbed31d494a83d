-- Views that the SQL definitions of the jobs build on.
WITH logs AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND "timestamp" >= '0001'
                THEN try_cast("timestamp" AS TIMESTAMP) END AS played_at
    FROM listening_logs
),
feed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND "timestamp" >= '0001'
                THEN try_cast("timestamp" AS TIMESTAMP) END AS played_at
    FROM play_feed
),
on_time_feed AS (
    SELECT * FROM feed WHERE received_at BETWEEN played_at AND played_at + INTERVAL 2 HOUR
),
plays AS (
    SELECT * FROM logs JOIN songs_metadata USING (song_id)
),
heard AS (
    SELECT DISTINCT user_id, song_id FROM listening_logs WHERE user_id IS NOT NULL AND song_id IS NOT NULL
),
transitions AS (
    SELECT song_id, next_song_id, count(*) AS transition_count
    FROM (
        SELECT *, lead(song_id) OVER in_order AS next_song_id, lead(played_at) OVER in_order AS next_played_at
        FROM (
            SELECT DISTINCT user_id, song_id, played_at FROM logs
            WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at IS NOT NULL
        )
        WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, song_id)
    )
    WHERE next_song_id <> song_id AND next_played_at <= played_at + INTERVAL 1800 SECOND
    GROUP BY ALL
),
song_neighbors AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY song_id) AS listeners FROM heard)
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, similar_song_id)::INT AS rank
    FROM (
        SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS shared_listeners,
               count(*) / (a.listeners + b.listeners - count(*)) AS similarity
        FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.song_id <> b.song_id
        GROUP BY a.song_id, b.song_id, a.listeners, b.listeners
        HAVING count(*) >= 3
    )
    QUALIFY rank <= 10
),
starting_catalog AS (
    SELECT * FROM songs_metadata
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist, genre, mood) = 1
),
edits AS (
    SELECT * FROM song_changes
    WHERE song_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY song_id, changed_at ORDER BY change_id DESC) = 1
),
song_weights AS (
    SELECT user_id, song_id,
           (CASE WHEN list_contains(fav_genres, genre) THEN 3 ELSE 1 END)
           * (CASE WHEN list_contains(fav_moods, mood) THEN 2 ELSE 1 END) AS weight
    FROM user_tastes, songs_metadata
    WHERE song_id IS NOT NULL
),
csv_records AS (
    -- The data lines of both deliveries, cut into fields; an empty field is null.
    SELECT delivery, file_name, raw_line,
           list_transform(
               regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: nullif(
                   CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields
    FROM (
        SELECT 'plays' AS delivery, * FROM log_csv_lines
        UNION ALL
        SELECT 'songs', * FROM song_csv_lines
    )
    QUALIFY line_no > min(line_no) OVER (PARTITION BY delivery, file_name)
            AND NOT regexp_full_match(raw_line, '[\x00-\x20]*')
),
delivered_logs AS (
    SELECT fields[1] AS user_id, fields[2] AS song_id,
           CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND fields[3] >= '0001'
                THEN try_cast(fields[3] AS TIMESTAMP) END AS "timestamp",
           CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN try_cast(fields[4] AS INT) END AS duration_sec,
           file_name, raw_line, fields
    FROM csv_records WHERE delivery = 'plays'
),
delivered_songs AS (
    SELECT fields[1] AS song_id, fields[2] AS title, fields[3] AS artist, fields[4] AS genre, fields[5] AS mood
    FROM csv_records WHERE delivery = 'songs'
)
