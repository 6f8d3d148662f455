-- The topic's rows with their text as "raw".
SELECT *, record_value AS raw FROM topic_records
