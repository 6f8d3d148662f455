-- The distinct usable terms in lower case.
SELECT DISTINCT lower(trim(term, ' ')) AS term FROM track_terms WHERE trim(term, ' ') <> ''
