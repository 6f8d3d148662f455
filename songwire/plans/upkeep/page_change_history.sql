WITH compared AS (
    SELECT *,
           [song_title, artist, duration::VARCHAR] IS DISTINCT FROM
               lag([song_title, artist, duration::VARCHAR])
               OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS is_change
    FROM {{page_fields}}
), numbered AS (
    SELECT *,
           sum(is_change::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)::INT AS version
    FROM compared
)
SELECT url, version, song_title, artist, duration, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY url, version, song_title, artist, duration
