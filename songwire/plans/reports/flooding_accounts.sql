WITH windows AS (
    SELECT user_id, min(posted_ms) AS start_ms,
           count(*) OVER (
               PARTITION BY user_id ORDER BY start_ms RANGE BETWEEN CURRENT ROW AND 599999 FOLLOWING
           ) AS size
    FROM {{timed_posts}}
    WHERE user_id IS NOT NULL AND tweet_id IS NOT NULL
    GROUP BY user_id, tweet_id
)
SELECT user_id, count(*) AS posts, max(size) AS peak_posts,
       first(start_ms ORDER BY size DESC, start_ms) AS peak_start_ms
FROM windows
GROUP BY user_id
HAVING peak_posts >= 10
