WITH active AS (
    SELECT user_id, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{timed_posts}}
    WHERE user_id IS NOT NULL AND url IS NOT NULL
), counts AS (
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
           count(DISTINCT user_id) AS active_users
    FROM active
    GROUP BY ALL
)
SELECT *,
       active_users / first(active_users) OVER (PARTITION BY cohort_week ORDER BY weeks_later)
           AS retention
FROM counts
