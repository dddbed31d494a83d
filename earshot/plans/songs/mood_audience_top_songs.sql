WITH dominant AS (
    SELECT user_id, mood AS dominant_mood
    FROM plays
    WHERE user_id IS NOT NULL
    GROUP BY user_id, mood
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood NULLS LAST) = 1
)
SELECT dominant_mood, row_number() OVER (PARTITION BY dominant_mood ORDER BY count(*) DESC, song_id)::INT AS rank,
       song_id, count(*) AS play_count, audience_size
FROM plays JOIN (SELECT *, count(*) OVER (PARTITION BY dominant_mood) AS audience_size FROM dominant) USING (user_id)
GROUP BY dominant_mood, song_id, audience_size
QUALIFY rank <= 10
