SELECT NULL::VARCHAR AS key, line AS value FROM {{tracked_lines}}
