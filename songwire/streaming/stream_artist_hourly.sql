WITH posts AS (
    SELECT date_trunc('hour', epoch_ms(posted_ms)) AS hour_start, artist, tweet_id,
           bool_and(epoch_us(arrived_at) > (posted_ms + 600000) * 1000) AS is_late
    FROM {{topic_posts}} JOIN {{newest_pages}} USING (url)
    WHERE artist <> '' AND posted_ms IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, artist, count(*) AS posts, count(*) FILTER (is_late) AS late_posts
FROM posts
GROUP BY ALL
