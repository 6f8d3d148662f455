WITH messages AS {{topic_messages}}
SELECT partition_id, record_offset, record.url, fetch_id, song_title, artist,
       coalesce(duration, 0) AS duration
FROM {{message_links}} AS record
LEFT JOIN {{page_fields}} AS page
    ON page.url = record.url AND epoch_us(fetched_at) - epoch_us(arrived_at) BETWEEN 0 AND 600000000
WHERE record.url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY partition_id, record_offset ORDER BY fetched_at, fetch_id) = 1
