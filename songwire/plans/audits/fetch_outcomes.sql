WITH attempts AS (
    SELECT url, fetched_at,
           CASE WHEN http_status = 200 AND html IS NOT NULL THEN 'ok'
                WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status = 404 THEN 'not_found'
                WHEN http_status = 429 THEN 'throttled'
                WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
                ELSE 'other'
           END AS outcome,
           max(fetched_at) FILTER (outcome = 'ok') OVER (PARTITION BY url) AS last_ok_at
    FROM page_fetches
)
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, outcome,
       count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (outcome <> 'ok' AND last_ok_at > fetched_at) AS recovered
FROM attempts
GROUP BY 1, 2
