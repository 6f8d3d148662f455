WITH ranked AS (
    SELECT day, artist, song_title, count(DISTINCT user_id) AS users,
           count(DISTINCT tweet_id) AS posts,
           row_number() OVER (
               PARTITION BY day ORDER BY users DESC, posts DESC, artist, song_title
           )::INT AS position
    FROM {{timed_posts}}
    WHERE type = 'music.song' AND user_id IS NOT NULL AND artist <> '' AND song_title <> ''
    GROUP BY day, artist, song_title
)
SELECT day, position, artist, song_title, users, posts, previous_position
FROM ranked
LEFT JOIN (SELECT day + 1 AS day, artist, song_title, position AS previous_position FROM ranked)
    USING (day, artist, song_title)
WHERE position <= 10
