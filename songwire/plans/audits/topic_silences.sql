WITH neighbours AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS silent_from, arrived_at AS silent_to
    FROM topic_records
    QUALIFY epoch_us(silent_to) - epoch_us(silent_from) > 600000000
)
SELECT silent_from, silent_to,
       (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (SELECT count(DISTINCT (partition_id, record_offset))
        FROM topic_records
        WHERE epoch_us(arrived_at) - epoch_us(silent_to) BETWEEN 0 AND 59999999) AS rush_records
FROM neighbours
