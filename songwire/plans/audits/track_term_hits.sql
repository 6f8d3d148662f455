WITH terms AS {{tracked_terms}},
hits AS (
    SELECT term, count(*) OVER (PARTITION BY line_id) AS terms_in_line
    FROM feed_lines JOIN terms ON contains(lower(line), term)
)
SELECT term, count(terms_in_line) AS matched_lines,
       count(*) FILTER (terms_in_line = 1) AS sole_lines
FROM terms LEFT JOIN hits USING (term)
GROUP BY term
