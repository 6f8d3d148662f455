"""Health and data quality checks for the feed, the topic, the fetcher and the landed rows."""
