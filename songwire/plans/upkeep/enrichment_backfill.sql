SELECT post.* REPLACE (
           if(page.url IS NULL, post.main_title, page.main_title) AS main_title,
           if(page.url IS NULL, post.song_title, page.song_title) AS song_title,
           if(page.url IS NULL, post.artist, page.artist) AS artist,
           if(page.url IS NULL, post.type, page.type) AS type,
           if(page.url IS NULL, post.description, page.description) AS description,
           if(page.url IS NULL, post.duration, page.duration) AS duration),
       page.url IS NOT NULL AS repaired
FROM landed_posts AS post
LEFT JOIN {{newest_pages}} AS page ON page.url = if(post.main_title IS NULL, post.url, NULL)
