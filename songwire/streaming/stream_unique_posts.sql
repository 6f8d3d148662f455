SELECT DISTINCT tweet_id, raw AS tweet FROM {{topic_posts}} WHERE tweet_id IS NOT NULL
