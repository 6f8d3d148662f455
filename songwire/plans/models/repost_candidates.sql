-- The first delivery of each post that could be reposted, with its label and its side of the split.
WITH posts AS {{topic_posts}},
originals AS (
    SELECT doc ->> '$.retweeted_status.id_str'
    FROM posts
    WHERE json_type(doc, '$.retweeted_status.id_str') = 'VARCHAR'
)
SELECT tweet_id, follower, tweet_id IN (FROM originals) AS reposted,
       make_timestamp(epoch_us(arrived_at)) >= DATE '2025-04-08' AS held_out
FROM posts
WHERE user_id IS NOT NULL AND NOT list_contains(json_keys(doc), 'retweeted_status')
QUALIFY row_number() OVER (
    PARTITION BY tweet_id ORDER BY arrived_at, partition_id, record_offset) = 1
