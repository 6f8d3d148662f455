-- The landed rows with a valid posting time, as "posted_ms" and "day".
SELECT *,
       try_cast(timestamp_ms AS BIGINT) AS posted_ms,
       DATE '1970-01-01' + try_cast(posted_ms // 86400000 AS INT) AS day
FROM landed_posts
WHERE regexp_full_match(timestamp_ms, '[0-9]{1,13}')
