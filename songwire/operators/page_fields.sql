-- The page columns of each usable fetch.
WITH tags AS (
    SELECT fetch_id, tag,
           if(tag = 0, '<title>', lower(max(value) FILTER (attribute = 'property'))) AS property,
           coalesce(max(value) FILTER (attribute = 'content' OR tag = 0), '') AS content
    FROM {{page_markup}}
    GROUP BY fetch_id, tag
), first_contents AS (
    SELECT fetch_id,
           arg_min(content, tag) FILTER (property = '<title>') AS title,
           arg_min(content, tag) FILTER (property = 'og:title') AS song_title,
           arg_min(content, tag) FILTER (property = 'twitter:audio:artist_name') AS artist,
           arg_min(content, tag) FILTER (property = 'og:type') AS type,
           arg_min(content, tag) FILTER (property = 'og:description') AS description,
           arg_min(content, tag) FILTER (property = 'music:duration') AS seconds
    FROM tags
    GROUP BY fetch_id
)
SELECT fetch_id, url, fetched_at,
       trim(regexp_replace(title, '[\s\v\x{A0}]+', ' ', 'g'), ' ') AS main_title,
       song_title, artist, type, description,
       coalesce(try_cast(regexp_extract(seconds, '^[+-]?[0-9]+$') AS INT), 0) AS duration
FROM first_contents JOIN page_fetches USING (fetch_id)
