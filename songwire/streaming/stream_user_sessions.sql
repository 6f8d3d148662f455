WITH steps AS (
    SELECT user_id, posted_ms, tweet_id, url,
           posted_ms - lag(posted_ms) OVER (PARTITION BY user_id ORDER BY posted_ms) AS pause
    FROM {{topic_posts}}
    WHERE user_id IS NOT NULL AND posted_ms IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY posted_ms)
               AS session
    FROM steps
)
SELECT user_id, min(posted_ms) AS start_ms, max(posted_ms) AS end_ms,
       count(DISTINCT tweet_id) AS posts, count(DISTINCT url) AS links
FROM numbered
GROUP BY user_id, session
