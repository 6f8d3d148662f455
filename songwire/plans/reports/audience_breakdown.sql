SELECT grouping(language, device, type)::INT AS level, language, device, type,
       count(DISTINCT tweet_id) AS posts, count(DISTINCT user_id) AS users
FROM landed_posts
WHERE tweet_id IS NOT NULL
GROUP BY CUBE (language, device, type)
HAVING posts > 0
