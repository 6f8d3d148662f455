-- The fractions of each regular poster's posts in the four quarters of the day.
WITH posts AS (
    SELECT user_id, min(posted_ms) % 86400000 // 21600000 AS part
    FROM {{timed_posts}}
    WHERE user_id IS NOT NULL AND tweet_id IS NOT NULL
    GROUP BY user_id, tweet_id
)
SELECT user_id, count(*) AS posts,
       avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening
FROM posts
GROUP BY user_id
HAVING count(*) >= 5
