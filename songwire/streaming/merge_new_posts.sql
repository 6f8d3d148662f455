WITH messages AS (
    SELECT ceil(floor(epoch_us(arrived_at) / 1000) / 5000)::BIGINT * 5000 AS kept,
           record_value AS raw
    FROM topic_records
), versions AS (
    FROM landed_posts
    UNION ALL BY NAME
    SELECT * RENAME (kept AS batch_ms) FROM {{clean_rows}}
)
FROM versions
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY batch_ms DESC, artist DESC, description DESC, device DESC, duration DESC,
             follower DESC, language DESC, location DESC, main_title DESC, song_title DESC,
             text_status DESC, timestamp_ms DESC, type DESC, url DESC, "user" DESC, user_id DESC
) = 1
