SELECT user_id, kind, row_number() OVER (PARTITION BY user_id, kind ORDER BY count(*) DESC, label)::INT AS rank,
       label, count(*) AS play_count
FROM (SELECT user_id, unnest(['genre', 'mood']) AS kind, unnest([genre, mood]) AS label FROM plays)
WHERE user_id IS NOT NULL AND label IS NOT NULL
GROUP BY user_id, kind, label
QUALIFY rank <= 3
