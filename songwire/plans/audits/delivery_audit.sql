SELECT line_id, times_heard, count(arrived_at) AS times_sent, min(arrived_at) AS first_arrived_at,
       CASE WHEN times_sent = 0 THEN 'lost'
            WHEN times_sent < times_heard THEN 'short'
            WHEN times_sent = times_heard THEN 'ok'
            ELSE 'surplus'
       END AS status
FROM (
    SELECT line, min(line_id) AS line_id, count(*) AS times_heard
    FROM {{tracked_lines}}
    GROUP BY line
)
LEFT JOIN (SELECT DISTINCT * FROM topic_records) ON record_value = line
GROUP BY line_id, times_heard
