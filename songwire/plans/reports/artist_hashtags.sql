WITH tagged AS (
    SELECT artist, tweet_id,
           lower(unnest(regexp_extract_all(
               ' ' || text_status, '[^\pL\pM\p{Nd}_]#([\pL\pM\p{Nd}_]+)', 1))) AS hashtag
    FROM landed_posts
    WHERE tweet_id IS NOT NULL AND artist <> ''
)
SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY posts DESC, hashtag)::INT AS position,
       hashtag, posts
FROM (SELECT artist, hashtag, count(DISTINCT tweet_id) AS posts FROM tagged GROUP BY ALL)
QUALIFY position <= 5
