SELECT make_timestamp(epoch_us(min(written_at)))::DATE AS day, min(written_at) AS first_written_at,
       tweet, count(*) AS copies
FROM archived_messages
WHERE tweet <> ''
GROUP BY tweet
