WITH messages AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS day, tweet AS raw FROM archived_messages
    UNION ALL
    SELECT make_timestamp(epoch_us(arrived_at))::DATE, record_value FROM topic_records
), documents AS (
    SELECT day, doc, count(*) OVER (PARTITION BY day) AS total
    FROM {{parsed_documents}}
    WHERE doc IS NOT NULL
), objects AS (
    SELECT day, total, 'message' AS scope, doc::JSON AS object FROM documents
    UNION ALL
    SELECT day, total, 'user', json_extract(doc, '$.user')
    FROM documents
    WHERE json_type(doc, '$.user') = 'OBJECT'
)
SELECT day, scope, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS messages, count(*) / max(total) AS share
FROM objects, json_each(object) AS member
GROUP BY 1, 2, 3, 4
