WITH messages AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS kept, tweet AS raw FROM archived_messages
)
SELECT * RENAME (kept AS day) FROM {{clean_rows}}
