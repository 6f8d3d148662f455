WITH messages AS (SELECT written_at, tweet AS raw FROM paired_archive),
stored AS (
    SELECT 'landed' AS other_side, make_timestamp(epoch_us(written_at))::DATE AS day,
           tweet_id, timestamp_ms, text_status
    FROM {{post_fields}}
    UNION ALL
    SELECT 'archive', epoch_ms(batch_ms)::DATE, tweet_id, timestamp_ms, text_status
    FROM paired_landed
)
SELECT min(day) AS day, min(other_side) AS missing_from, tweet_id, timestamp_ms, text_status,
       count(*) AS copies
FROM stored
WHERE tweet_id IS NOT NULL
GROUP BY tweet_id, timestamp_ms, text_status
HAVING count(DISTINCT other_side) = 1
