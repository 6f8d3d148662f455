WITH messages AS (
    SELECT NULL AS written_at, record_value AS raw FROM topic_records
    UNION ALL
    SELECT written_at, tweet FROM archived_messages
), documents AS {{parsed_documents}},
deleted AS (
    SELECT DISTINCT doc ->> '$.delete.status.id_str' AS id
    FROM documents
    WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR'
), stored AS (
    SELECT 'landed' AS store, epoch_ms(batch_ms)::DATE AS day, tweet_id FROM landed_posts
    UNION ALL
    SELECT 'archive', make_timestamp(epoch_us(written_at))::DATE,
           if(json_type(doc, '$.id_str') = 'VARCHAR', doc ->> '$.id_str', NULL)
    FROM documents
    WHERE written_at IS NOT NULL
)
SELECT store, day, count(id) AS rows_removed, count(*) - count(id) AS rows_left
FROM stored LEFT JOIN deleted ON id = tweet_id
GROUP BY store, day
