WITH daily AS (
    SELECT artist, day, count(DISTINCT user_id) AS users
    FROM {{timed_posts}}
    WHERE user_id IS NOT NULL AND artist <> ''
    GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT coalesce(sum(users), 0)
            FROM daily AS earlier
            WHERE earlier.artist = daily.artist AND daily.day - earlier.day BETWEEN 1 AND 7) AS week
    FROM daily
)
SELECT artist, day, users, week / 7 AS baseline, users / nullif(baseline, 0) AS lift
FROM compared
WHERE users >= 5 AND 7 * users >= 3 * week AND day >= (SELECT min(day) + 7 FROM daily)
