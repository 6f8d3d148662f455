WITH messages AS (SELECT NULL AS kept, record_value AS raw FROM topic_records)
SELECT * EXCLUDE (kept) FROM {{clean_rows}}
