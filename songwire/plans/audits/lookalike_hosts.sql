WITH messages AS {{topic_messages}}
SELECT regexp_extract(url, '^https://([^/?#]*)', 1) AS host, count(DISTINCT url) AS links,
       count(DISTINCT (partition_id, record_offset)) AS records,
       min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at
FROM {{message_links}}
WHERE host <> 'open.tunes.example'
GROUP BY host
