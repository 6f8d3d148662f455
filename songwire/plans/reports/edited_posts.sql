WITH texts AS (
    SELECT tweet_id, text_status, min(arrived_at) AS arrived_at
    FROM {{topic_posts}}
    WHERE text_status IS NOT NULL
    GROUP BY ALL
)
SELECT tweet_id, count(*) AS versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_edited_at,
       first(text_status ORDER BY arrived_at, text_status) AS first_text,
       last(text_status ORDER BY arrived_at, text_status) AS last_text
FROM texts
GROUP BY tweet_id
HAVING versions > 1
