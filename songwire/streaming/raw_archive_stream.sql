SELECT record_value AS tweet FROM topic_records
