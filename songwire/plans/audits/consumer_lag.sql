WITH ends AS (
    SELECT *,
           (SELECT max(record_offset) + 1
            FROM topic_records AS record
            WHERE record.partition_id = saved.partition_id AND arrived_at <= committed_at)
               AS end_offset
    FROM offset_commits AS saved
)
SELECT commit_id, group_name, partition_id, committed_at, end_offset,
       if(end_offset < next_offset, 0, end_offset - next_offset) AS offsets_behind,
       (next_offset < lag(next_offset) OVER (
           PARTITION BY group_name, partition_id ORDER BY committed_at, commit_id)) IS TRUE
           AS rewound
FROM ends
