WITH messages AS {{topic_messages}}
SELECT DISTINCT partition_id, record_offset, generate_subscripts(candidates, 1)::INT AS position,
       unnest(candidates) AS candidate
FROM {{message_links}}
