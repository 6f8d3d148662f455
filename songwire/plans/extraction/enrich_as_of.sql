WITH messages AS {{topic_messages}}
SELECT partition_id, record_offset, record.url, fetch_id, main_title, song_title, artist, type,
       description, coalesce(duration, 0) AS duration
FROM {{message_links}} AS record
LEFT JOIN {{page_fields}} AS page ON page.url = record.url AND fetched_at <= arrived_at
WHERE record.url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY partition_id, record_offset ORDER BY fetched_at DESC, fetch_id DESC) = 1
