SELECT source, device, count(*) AS messages
FROM {{topic_posts}}
WHERE source IS NOT NULL
GROUP BY ALL
