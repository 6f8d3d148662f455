SELECT partition_id, record_offset, tweet_id, language, text_status, timestamp_ms, source, "user",
       user_id, follower, location
FROM {{topic_posts}}
