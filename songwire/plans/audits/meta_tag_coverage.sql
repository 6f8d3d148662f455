WITH dated AS (
    SELECT fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS day,
           count(*) OVER (PARTITION BY day) AS total
    FROM page_fetches
    WHERE http_status = 200 AND html IS NOT NULL
)
SELECT day, attribute, lower(value) AS label, count(DISTINCT fetch_id) AS pages,
       count(DISTINCT fetch_id) / max(total) AS share
FROM {{page_markup}} JOIN dated USING (fetch_id)
WHERE attribute IN ('property', 'name') AND value <> ''
GROUP BY 1, 2, 3
