WITH messages AS (SELECT tweet AS raw FROM archived_messages),
bodies AS (
    SELECT doc,
           CASE WHEN json_type(doc, '$.retweeted_status') = 'OBJECT' THEN 'repost'
                WHEN json_type(doc, '$.in_reply_to_status_id_str') = 'VARCHAR' THEN 'reply'
                ELSE 'original'
           END AS kind,
           json_extract(doc, if(kind = 'repost', '$.retweeted_status', '$')) AS body,
           json_extract(body, if(kind = 'repost', '$.id_str', '$.in_reply_to_status_id_str'))
               AS parent,
           json_type(body, '$.extended_tweet.full_text') = 'VARCHAR' AS is_long,
           json_extract(body, if(is_long, '$.extended_tweet.full_text', '$.text')) AS text,
           json_extract(body, if(is_long, '$.extended_tweet.entities', '$.entities')) AS entities
    FROM {{parsed_documents}}
    WHERE json_type(doc, '$.id_str') = 'VARCHAR'
)
SELECT doc ->> '$.id_str' AS tweet_id, kind,
       if(json_type(parent) = 'VARCHAR', parent ->> '$', NULL) AS parent_id,
       if(json_type(text) = 'VARCHAR', text ->> '$', NULL) AS full_text,
       coalesce(list_transform(
           list_filter(
               json_extract(entities, '$.hashtags[*].text'),
               lambda tag: json_type(tag) = 'VARCHAR'),
           lambda tag: tag ->> '$'), []) AS hashtags
FROM bodies
