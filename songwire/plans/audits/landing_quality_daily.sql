SELECT epoch_ms(batch_ms)::DATE AS day, count(*) AS landed_rows,
       count(DISTINCT batch_ms) AS batches,
       count(*) FILTER (tweet_id IS NULL) AS blank_rows,
       count(tweet_id) FILTER (user_id IS NULL) AS partial_rows,
       count(tweet_id) FILTER (regexp_full_match(timestamp_ms, '[0-9]{1,13}') IS NOT TRUE)
           AS bad_time_rows,
       count(tweet_id) FILTER (copy > 1) AS repeat_rows,
       count(url) AS linked_rows,
       count(url) FILTER (main_title IS NOT NULL) / nullif(count(url), 0) AS lookup_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_ms) AS copy FROM landed_posts
)
GROUP BY 1
