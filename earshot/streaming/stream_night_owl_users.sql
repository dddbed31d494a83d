SELECT user_id, min(received_at) AS flagged_at
FROM (SELECT *, played_at::DATE AS night FROM feed)
WHERE user_id IS NOT NULL AND hour(played_at) < 5
GROUP BY user_id, night
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY flagged_at) = 2
