SELECT url, * EXCLUDE (url) FROM {{newest_pages}}
