WITH RECURSIVE posts AS MATERIALIZED (
    SELECT tweet_id,
           if(json_type(doc, '$.in_reply_to_status_id_str') = 'VARCHAR',
              doc ->> '$.in_reply_to_status_id_str', NULL) AS parent
    FROM {{topic_posts}}
    WHERE tweet_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id ORDER BY arrived_at, partition_id, record_offset) = 1
), rooted AS (
    SELECT tweet_id, tweet_id AS root_id, 0 AS depth, parent IS NULL AS complete
    FROM posts
    WHERE parent IS NULL OR parent NOT IN (SELECT tweet_id FROM posts)
    UNION ALL
    SELECT posts.tweet_id, root_id, depth + 1, complete
    FROM posts JOIN rooted ON posts.parent = rooted.tweet_id
)
SELECT tweet_id, root_id, depth, complete IS TRUE AS complete
FROM posts LEFT JOIN rooted USING (tweet_id)
