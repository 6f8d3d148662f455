WITH fields(column_name, path) AS (
    VALUES ('language', '$.lang'), ('text_status', '$.text'), ('timestamp_ms', '$.timestamp_ms'),
           ('source', '$.source'), ('user', '$.user.screen_name'), ('user_id', '$.user.id_str'),
           ('location', '$.user.location')
), posts AS (
    FROM {{topic_posts}} WHERE bad_key IS NOT NULL
), lost AS (
    SELECT bad_key, column_name
    FROM posts, fields
    WHERE json_type(doc, path) = 'VARCHAR' AND (to_json(posts) ->> column_name) IS NULL
    UNION ALL
    SELECT bad_key, 'follower' FROM posts WHERE count_value IS NOT NULL
)
SELECT bad_key, column_name, count(*) AS messages FROM lost GROUP BY ALL
