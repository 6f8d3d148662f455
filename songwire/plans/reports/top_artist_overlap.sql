WITH audiences AS (
    SELECT artist, list(DISTINCT user_id) AS users
    FROM landed_posts
    WHERE user_id IS NOT NULL AND artist <> ''
    GROUP BY artist
    ORDER BY len(users) DESC, artist
    LIMIT 100
)
SELECT a.artist AS artist_a, b.artist AS artist_b, len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS common_users,
       common_users / (users_a + users_b - common_users) AS overlap
FROM audiences AS a JOIN audiences AS b ON a.artist < b.artist
WHERE common_users > 0
