WITH messages AS {{topic_messages}},
demand AS (
    SELECT url, count(DISTINCT (partition_id, record_offset)) AS records,
           max(arrived_at) AS last_seen_at
    FROM {{message_links}}
    GROUP BY url
), pages AS (
    SELECT url, max(fetched_at) AS page_at
    FROM page_fetches
    WHERE http_status = 200 AND html IS NOT NULL
    GROUP BY url
)
SELECT *, (epoch_us(last_seen_at) // 1000 - epoch_us(page_at) // 1000) // 1000 AS age_seconds
FROM demand JOIN pages USING (url)
WHERE age_seconds > 86400
