WITH repaired AS (SELECT * EXCLUDE (repaired) FROM {{enrichment_backfill}}),
compacted AS (WITH landed_posts AS (FROM repaired) SELECT * EXCLUDE (day) FROM {{compact_landed}}),
messages AS (
    SELECT ceil(floor(epoch_us(written_at) / 1000) / 5000)::BIGINT * 5000 AS kept, tweet AS raw
    FROM (
        SELECT written_at, tweet FROM archived_messages
        UNION ALL
        SELECT arrived_at, record_value FROM topic_records
    )
), deleted AS (
    SELECT doc ->> '$.delete.status.id_str'
    FROM {{parsed_documents}}
    WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR'
), versions AS (
    FROM compacted
    UNION ALL BY NAME
    SELECT * RENAME (kept AS batch_ms) FROM {{clean_rows}}
)
SELECT epoch_ms(batch_ms)::DATE AS day, *
FROM versions
WHERE tweet_id IS NOT NULL AND tweet_id NOT IN (FROM deleted)
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY batch_ms DESC, artist DESC, description DESC, device DESC, duration DESC,
             follower DESC, language DESC, location DESC, main_title DESC, song_title DESC,
             text_status DESC, timestamp_ms DESC, type DESC, url DESC, "user" DESC, user_id DESC
) = 1
