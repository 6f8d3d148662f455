SELECT user_id, "user", follower, location,
       min(posted_ms) OVER (PARTITION BY user_id) AS first_ms, posted_ms AS last_ms
FROM (FROM {{timed_posts}} UNION ALL BY NAME FROM {{topic_posts}})
WHERE user_id IS NOT NULL AND posted_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY posted_ms DESC, follower DESC, "user" DESC, location DESC) = 1
