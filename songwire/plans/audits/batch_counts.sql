SELECT ceil(floor(epoch_us(arrived_at) / 1000) / 5000)::BIGINT * 5000 AS batch_ms,
       count(*) AS messages,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes
FROM topic_records
GROUP BY 1
