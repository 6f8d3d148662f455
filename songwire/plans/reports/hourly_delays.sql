-- All delays of each hour of arrival in ascending order, against which quantiles can be checked.
SELECT epoch_us(arrived_at) // 3600000000 * 3600 AS hour_start_seconds,
       list_sort(list(epoch_us(arrived_at) // 1000 - posted_ms)) AS delays
FROM (
    SELECT DISTINCT partition_id, record_offset, arrived_at, posted_ms
    FROM {{topic_posts}}
    WHERE posted_ms IS NOT NULL
)
GROUP BY ALL
