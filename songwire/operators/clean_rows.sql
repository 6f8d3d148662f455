-- The sixteen clean columns for each row of "messages", after its column "kept".
SELECT kept, artist, description, device, coalesce(duration, 0) AS duration, follower, language,
       location, main_title, song_title, text_status, timestamp_ms, tweet_id, type, url, "user",
       user_id
FROM {{linked_posts}} LEFT JOIN {{newest_pages}} USING (url)
