-- Each row of "messages" with its link, the fields of its post and its time as "posted_ms".
WITH linked AS {{message_links}}
SELECT *, try_cast(regexp_extract(timestamp_ms, '^[0-9]{1,13}$') AS BIGINT) AS posted_ms
FROM (WITH messages AS (FROM linked) FROM {{post_fields}})
