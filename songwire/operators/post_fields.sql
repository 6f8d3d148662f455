-- Each row of "messages" with the fields of its post, and the key of the first bad one.
WITH typed AS (
    SELECT *,
           doc ->> '$.user.followers_count' AS count_text,
           CASE json_type(doc, '$.user.followers_count')
               WHEN 'VARCHAR' THEN try_cast(regexp_extract(count_text, '^[+-]?[0-9]+$') AS INT)
               WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(count_text AS DOUBLE)) AS BIGINT)
               WHEN 'BIGINT' THEN try_cast(count_text AS BIGINT)
               WHEN 'UBIGINT' THEN try_cast(count_text AS BIGINT)
           END::HUGEINT AS count_value
    FROM {{parsed_documents}}
), checked AS (
    SELECT *,
           list_position(list_transform([
               json_type(doc, '$.id_str') = 'VARCHAR',
               json_type(doc, '$.lang') = 'VARCHAR',
               json_type(doc, '$.text') = 'VARCHAR',
               json_type(doc, '$.timestamp_ms') = 'VARCHAR',
               json_type(doc, '$.source') = 'VARCHAR',
               json_type(doc, '$.user') = 'OBJECT',
               json_type(doc, '$.user.screen_name') = 'VARCHAR',
               json_type(doc, '$.user.id_str') = 'VARCHAR',
               count_value IS NOT NULL,
               json_type(doc, '$.user.location') = 'VARCHAR',
               false], lambda good: good IS TRUE), false) AS first_bad
    FROM typed
)
SELECT * EXCLUDE (count_text, first_bad),
       if(first_bad > 1, doc ->> '$.id_str', NULL) AS tweet_id,
       if(first_bad > 2, doc ->> '$.lang', NULL) AS language,
       if(first_bad > 3, doc ->> '$.text', NULL) AS text_status,
       if(first_bad > 4, doc ->> '$.timestamp_ms', NULL) AS timestamp_ms,
       if(first_bad > 5, doc ->> '$.source', NULL) AS source,
       if(first_bad > 7, doc ->> '$.user.screen_name', NULL) AS "user",
       if(first_bad > 8, doc ->> '$.user.id_str', NULL) AS user_id,
       if(first_bad > 9, ((count_value + 2147483648) & 4294967295) - 2147483648, 0)::INT
           AS follower,
       if(first_bad > 10, doc ->> '$.user.location', NULL) AS location,
       ['id_str', 'lang', 'text', 'timestamp_ms', 'source', 'user', 'user.screen_name',
        'user.id_str', 'user.followers_count'][first_bad] AS bad_key,
       CASE WHEN strpos(source, '</a') > strpos(source, '">') + 1 AND first_bad > 5
            THEN source[strpos(source, '">') + 2 : strpos(source, '</a') - 1]
       END AS device
FROM checked
