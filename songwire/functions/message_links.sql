-- Each row of "messages" with the candidate links in its text "raw" and the longest as "url".
SELECT *,
       'https://' || list_reduce(
           list_prepend(NULL, candidates),
           lambda best, next: CASE
               WHEN length(regexp_replace(next, '[^\x{0}-\x{FFFF}]', '..', 'g'))
                 <= length(regexp_replace(best, '[^\x{0}-\x{FFFF}]', '..', 'g'))
               THEN best ELSE next END) AS url
FROM (
    SELECT *,
           list_transform(
               regexp_extract_all(
                   raw,
                   replace('(open.tunes.example.*?)"', '.', '[^\n\r\x{85}\x{2028}\x{2029}]'),
                   1),
               lambda link: replace(link, '\', '')) AS candidates
    FROM messages
)
