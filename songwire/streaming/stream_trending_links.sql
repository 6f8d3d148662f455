WITH windowed AS (
    SELECT epoch_ms((posted_ms // 900000 - unnest([0, 1, 2, 3])) * 900000) AS window_start,
           url, user_id
    FROM {{topic_posts}}
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND posted_ms IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY users DESC, url)::INT AS position,
       url, users
FROM (SELECT window_start, url, count(DISTINCT user_id) AS users FROM windowed GROUP BY ALL)
QUALIFY position <= 5
