SELECT epoch_ms(batch_ms)::DATE AS day, *
FROM landed_posts
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY main_title IS NULL, batch_ms DESC, artist DESC, description DESC, device DESC,
             duration DESC, follower DESC, language DESC, location DESC, main_title DESC,
             song_title DESC, text_status DESC, timestamp_ms DESC, type DESC, url DESC,
             "user" DESC, user_id DESC) = 1
