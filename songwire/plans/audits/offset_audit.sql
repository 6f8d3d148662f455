WITH steps AS (
    SELECT partition_id, record_offset, count(*) AS deliveries,
           coalesce(record_offset - lag(record_offset) OVER in_order - 1, 0) AS skipped,
           arrived_at < lag(arrived_at) OVER in_order AS is_reversal
    FROM topic_records
    GROUP BY partition_id, record_offset, arrived_at
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS records, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
       max(skipped) AS largest_gap, count(*) FILTER (is_reversal) AS time_reversals
FROM steps
GROUP BY partition_id
