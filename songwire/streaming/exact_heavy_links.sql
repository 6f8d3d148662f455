-- What the sketch gives as long as it has a counter for every link.
SELECT url, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS linked_rows
FROM {{longest_link}}
WHERE url IS NOT NULL
GROUP BY url
QUALIFY estimated_rows >= 0.004 * linked_rows
