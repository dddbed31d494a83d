WITH active AS (
    SELECT user_id, date_trunc('week', played_at)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM logs
    WHERE user_id IS NOT NULL AND played_at >= TIMESTAMP '2025-02-24' AND played_at < TIMESTAMP '2025-04-07'
)
SELECT cohort_week, later::INT AS weeks_later, count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (week = cohort_week + 7 * later::INT) AS active_users,
       active_users / cohort_size AS retention
FROM active JOIN range(6) steps(later) ON cohort_week + 7 * later::INT <= DATE '2025-03-31'
GROUP BY cohort_week, later
