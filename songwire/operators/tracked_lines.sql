-- The feed's rows that mention a tracked term.
FROM feed_lines WHERE EXISTS (FROM {{tracked_terms}} WHERE contains(lower(line), term))
