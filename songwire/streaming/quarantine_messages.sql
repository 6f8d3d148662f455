SELECT partition_id, record_offset,
       CASE WHEN coalesce(raw, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT list_contains(json_keys(doc), 'id_str')
             AND list_has_any(json_keys(doc), ['delete', 'limit', 'warning']) THEN 'notice'
            ELSE bad_key
       END AS reason,
       record_value
FROM {{topic_posts}}
WHERE reason IS NOT NULL
