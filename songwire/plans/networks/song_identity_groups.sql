WITH RECURSIVE songs AS MATERIALIZED (FROM {{page_fields}} WHERE type = 'music.song'),
traits AS MATERIALIZED (
    SELECT url, [regexp_replace(regexp_extract(url, '^[^?#]*'), '/$', '')] AS trait FROM songs
    UNION
    SELECT url, [lower(artist), lower(song_title)]
    FROM songs
    WHERE artist <> '' AND song_title <> ''
), reaches AS (
    SELECT url, url AS other FROM traits
    UNION
    SELECT reaches.url, b.url
    FROM reaches JOIN traits AS a ON a.url = other JOIN traits AS b ON a.trait = b.trait
)
SELECT url, min(other) AS group_url, count(*) AS group_size FROM reaches GROUP BY url
