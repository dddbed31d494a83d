WITH distinct_plays AS (
    SELECT DISTINCT * FROM logs WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND duration_sec BETWEEN 1 AND 3600
),
levels AS (
    SELECT user_id, sum(sum(change)) OVER sweep AS running, lead(moment) OVER sweep - moment AS lasts
    FROM (
        SELECT user_id, epoch(played_at)::BIGINT + unnest([0, duration_sec]) AS moment, unnest([1, -1]) AS change
        FROM distinct_plays
    )
    GROUP BY user_id, moment
    WINDOW sweep AS (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, max(running)::BIGINT AS peak_plays, sum(lasts)::BIGINT AS overlap_sec
FROM levels
WHERE running > 1
GROUP BY user_id
