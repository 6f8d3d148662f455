SELECT partition_id, record_offset, record_value AS tweet
FROM topic_records
JOIN (
    SELECT partition_id, last(next_offset ORDER BY committed_at, commit_id) AS start
    FROM offset_commits
    WHERE group_name = 'lander'
    GROUP BY partition_id
) USING (partition_id)
WHERE record_offset >= start
