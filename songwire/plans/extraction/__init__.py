"""Jobs that extract typed columns from raw messages and fetched pages."""
