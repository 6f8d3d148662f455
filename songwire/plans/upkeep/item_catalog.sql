WITH items AS (
    SELECT *,
           unnest(regexp_extract(
               regexp_extract(url, '^[^?#]*'),
               '/(track|album|playlist|episode|artist)/([A-Za-z0-9]+)/?$',
               ['kind', 'item_id']))
    FROM {{page_fields}}
)
SELECT kind, item_id, count(DISTINCT url) OVER item AS links,
       min(fetched_at) OVER item AS first_fetched_at, song_title, artist, duration
FROM items
WHERE kind <> ''
WINDOW item AS (PARTITION BY kind, item_id)
QUALIFY row_number() OVER (item ORDER BY song_title IS NULL, fetched_at DESC, fetch_id DESC) = 1
