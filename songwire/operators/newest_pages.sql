-- The page columns of each link's newest usable fetch.
FROM {{page_fields}}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
