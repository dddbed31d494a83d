SELECT user_id, genre, count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS loyalty_score,
       loyalty_score > 0.8 AS is_loyal
FROM play_feed JOIN songs_metadata USING (song_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre NULLS LAST) = 1
