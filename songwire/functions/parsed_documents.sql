-- Each row of "messages" with "doc": the JSON object that its text "raw" starts with, or null.
WITH leading_objects AS (
    SELECT raw,
           CASE WHEN json_valid(raw) THEN raw
                ELSE list_filter(
                    list_transform(
                        range(1, len(string_split(raw, '}'))),
                        lambda n: array_to_string(string_split(raw, '}')[:n], '}') || '}'),
                    lambda prefix: json_valid(prefix))[1]
           END AS doc
    FROM (SELECT DISTINCT raw FROM messages)
    WHERE regexp_matches(raw, '^\s*\{')
)
SELECT messages.*, doc
FROM messages
LEFT JOIN (
    SELECT raw, doc
    FROM leading_objects
    WHERE (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(doc))
) USING (raw)
