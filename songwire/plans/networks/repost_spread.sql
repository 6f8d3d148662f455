WITH posts AS (
    SELECT tweet_id, user_id, follower, try_cast(timestamp_ms AS BIGINT) AS ms,
           if(json_type(doc, '$.retweeted_status.id_str') = 'VARCHAR',
              doc ->> '$.retweeted_status.id_str', NULL) AS original_id
    FROM {{topic_posts}}
    WHERE user_id IS NOT NULL AND regexp_full_match(timestamp_ms, '[0-9]{1,13}')
), timings AS (
    SELECT original_id, list(ms ORDER BY ms) AS times
    FROM (SELECT original_id, min(ms) AS ms FROM posts GROUP BY original_id, tweet_id)
    GROUP BY original_id
), audiences AS (
    SELECT original_id, count(*) AS users, sum(greatest(follower, 0))::BIGINT AS reach
    FROM (SELECT original_id, max(follower) AS follower FROM posts GROUP BY original_id, user_id)
    GROUP BY original_id
), originals AS (SELECT tweet_id AS original_id, min(ms) AS posted_ms FROM posts GROUP BY tweet_id)
SELECT original_id, posted_ms, len(times) AS reposts, users, reach, times[1] AS first_ms,
       times[(reposts + 1) // 2] AS half_ms, times[-1] AS last_ms,
       half_ms - posted_ms AS half_life_ms
FROM timings JOIN audiences USING (original_id) LEFT JOIN originals USING (original_id)
