SELECT 'lander' AS group_name, partition_id, max(record_offset) + 1 AS next_offset,
       count(*) AS committed_rows
FROM topic_records
GROUP BY partition_id
