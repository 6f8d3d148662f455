WITH cells AS (
    SELECT 'raw' AS output, 'tweet' AS column_name, record_value AS value FROM topic_records
    UNION ALL
    SELECT 'clean', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{clean_messages}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT output, column_name, count(*) AS stored_rows, count(value) AS filled_rows,
       coalesce(sum(
           if(column_name IN ('follower', 'duration'), try_cast(value AS BIGINT), length(value))
       ), 0)::BIGINT AS control_total
FROM cells
GROUP BY output, column_name
