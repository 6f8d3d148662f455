-- One row per decoded value in the markup of a usable fetch: its title as tag 0, and each attribute
-- of its meta tags, which are numbered from 1. Only everyday entity names are known here.
WITH visible AS (
    SELECT fetch_id,
           regexp_replace(
               html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'
           ) AS html
    FROM page_fetches
    WHERE http_status = 200 AND html IS NOT NULL
), tags AS (
    SELECT fetch_id, generate_subscripts(found, 1) AS tag, unnest(found) AS text
    FROM (
        SELECT fetch_id,
               regexp_extract_all(html, '(?i)<meta(\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)>', 1) AS found
        FROM visible
    )
), attributes AS (
    SELECT fetch_id, tag,
           unnest(regexp_extract_all(text, '[^\s=/]+\s*=\s*(?:"[^"]*"|''[^'']*''|\S*)')) AS pair
    FROM tags
), written AS (
    SELECT fetch_id, tag, lower(regexp_extract(pair, '^[^\s=]+')) AS attribute,
           regexp_replace(pair, '(?s)^[^=]*=\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS value
    FROM attributes
    UNION ALL
    SELECT fetch_id, 0, 'title', regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1)
    FROM visible
)
SELECT fetch_id, tag, attribute,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(value, '&#?\w+;|[^&]+|&'),
           lambda piece: CASE
               WHEN regexp_full_match(piece, '&#([0-9]+|[xX][0-9a-fA-F]+);')
               THEN chr(try_cast('0' || piece[3:-2] AS INT))
               ELSE coalesce(MAP {
                   '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': chr(39),
                   '&nbsp;': chr(160), '&eacute;': 'é'}[piece], piece)
           END), ''), '') AS value
FROM written
