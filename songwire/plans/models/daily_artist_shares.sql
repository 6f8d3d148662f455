-- Who shared which artist on which day of landing: what the models learn from and are judged on.
SELECT DISTINCT user_id, artist, make_timestamp(batch_ms * 1000)::DATE AS day
FROM landed_posts
WHERE user_id IS NOT NULL AND artist <> ''
