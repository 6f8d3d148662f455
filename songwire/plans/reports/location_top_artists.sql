WITH shares AS (
    SELECT artist, user_id,
           -- Unicode keeps the dot of this capital, which DuckDB's lower() drops.
           lower(replace(trim(regexp_replace(location, '[\s\v]+', ' ', 'g'), ' '),
                         'İ', 'i' || chr(775))) AS place,
           count(DISTINCT user_id) OVER (PARTITION BY place) AS all_users
    FROM landed_posts
    WHERE user_id IS NOT NULL AND artist <> '' AND place <> ''
)
SELECT place, row_number() OVER (PARTITION BY place ORDER BY users DESC, artist)::INT AS position,
       artist, users, users / all_users AS share
FROM (SELECT place, artist, all_users, count(DISTINCT user_id) AS users FROM shares GROUP BY ALL)
QUALIFY position <= 3
