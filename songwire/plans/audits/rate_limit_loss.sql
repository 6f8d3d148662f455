WITH messages AS (SELECT connection_id, received_at, line AS raw FROM feed_lines),
lines AS (
    SELECT connection_id, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
           json_type(doc, '$.id_str') = 'VARCHAR' AS is_post,
           try_cast(regexp_extract(json_extract(doc, '$.limit.track'), '^[0-9]{1,18}$') AS BIGINT)
               AS total
    FROM {{parsed_documents}}
)
SELECT connection_id, hour_start, count(*) FILTER (is_post) AS posts, count(total) AS notices,
       coalesce(max(max(total)) OVER hours, 0)
       - coalesce(max(max(total)) OVER (hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS withheld
FROM lines
GROUP BY connection_id, hour_start
WINDOW hours AS (PARTITION BY connection_id ORDER BY hour_start)
