WITH messages AS (SELECT NULL AS kept, line AS raw FROM {{tracked_lines}})
SELECT * EXCLUDE (kept) FROM {{clean_rows}}
