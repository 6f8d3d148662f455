WITH shares AS (
    SELECT *, row_number() OVER (PARTITION BY artist, user_id ORDER BY follower DESC) = 1 AS is_peak
    FROM landed_posts
    WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL AND artist <> ''
)
SELECT artist, count(DISTINCT tweet_id) AS posts,
       count(DISTINCT tweet_id) FILTER (starts_with(text_status, 'RT @')) AS reposts,
       count(DISTINCT user_id) AS users, count(DISTINCT song_title) AS titles,
       sum(if(is_peak, greatest(follower, 0), 0))::BIGINT AS reach
FROM shares
GROUP BY artist
