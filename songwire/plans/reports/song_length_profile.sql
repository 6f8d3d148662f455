SELECT language, len(sorted) AS shares, list_avg(sorted) AS mean_seconds,
       sorted[(shares + 9) // 10] AS p10_seconds,
       sorted[(shares + 1) // 2] AS median_seconds,
       sorted[(9 * shares + 9) // 10] AS p90_seconds
FROM (
    SELECT language, list(duration ORDER BY duration) AS sorted
    FROM (
        SELECT DISTINCT language, tweet_id, duration
        FROM landed_posts
        WHERE type = 'music.song' AND tweet_id IS NOT NULL AND duration > 0
    )
    GROUP BY language
)
