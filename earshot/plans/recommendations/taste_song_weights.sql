SELECT user_id, weight, count(*) AS song_count,
       weight / sum(weight * count(*)) OVER (PARTITION BY user_id) AS song_probability
FROM song_weights
GROUP BY user_id, weight
