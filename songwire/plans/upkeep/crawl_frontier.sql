WITH messages AS {{topic_messages}},
demand AS (
    SELECT url, count(DISTINCT (partition_id, record_offset)) AS waiting_records,
           min(arrived_at) AS first_seen_at
    FROM {{message_links}}
    WHERE url IS NOT NULL
      AND url NOT IN (SELECT url FROM page_fetches WHERE http_status = 200 AND html IS NOT NULL)
    GROUP BY url
)
SELECT demand.*, count(fetch_id) OVER (PARTITION BY url) AS attempts,
       fetched_at AS last_attempt_at, http_status AS last_status
FROM demand LEFT JOIN page_fetches USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
