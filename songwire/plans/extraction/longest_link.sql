WITH messages AS {{topic_messages}}
SELECT partition_id, record_offset, url FROM {{message_links}}
