SELECT day, url,
       array_to_string(list_filter(
           regexp_split_to_array(lower(text_status), '[\s\v]+'),
           lambda word: word <> '' AND NOT regexp_matches(word, '^https?://')), ' ') AS slogan,
       count(DISTINCT user_id) AS users, min(posted_ms) AS first_ms, max(posted_ms) AS last_ms
FROM {{timed_posts}}
WHERE user_id IS NOT NULL AND url IS NOT NULL AND NOT starts_with(text_status, 'RT @')
GROUP BY 1, 2, 3
HAVING users >= 5 AND slogan <> ''
