WITH RECURSIVE lookups AS MATERIALIZED (
    WITH messages AS {{topic_messages}}
    SELECT DISTINCT partition_id, record_offset, url, epoch_us(arrived_at) AS micros
    FROM {{message_links}}
    WHERE url IS NOT NULL
), lifetimes AS (SELECT unnest([5, 60, 600, 3600, 86400]) AS lifetime_seconds),
chain AS (
    SELECT url, lifetime_seconds, min(micros) AS micros FROM lookups, lifetimes GROUP BY ALL
    UNION ALL
    SELECT url, lifetime_seconds, min(lookups.micros)
    FROM chain JOIN lookups USING (url)
    WHERE lookups.micros >= chain.micros + lifetime_seconds * 1000000::BIGINT
    GROUP BY ALL
), counted AS (
    SELECT lifetime_seconds, micros, false AS is_request FROM lookups, lifetimes
    UNION ALL
    SELECT lifetime_seconds, micros, true FROM chain
)
SELECT lifetime_seconds, date_trunc('hour', make_timestamp(micros)) AS hour_start,
       count(*) FILTER (NOT is_request) AS lookups, count(*) FILTER (is_request) AS requests,
       (lookups - requests) / lookups AS hit_rate
FROM counted
GROUP BY lifetime_seconds, hour_start
