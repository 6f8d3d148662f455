"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "line_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, line STRING"
TRACK_TERMS = "term_id BIGINT, term STRING"
TOPIC_RECORDS = (
    "record_offset BIGINT, partition_id BIGINT, arrived_at TIMESTAMP, record_key STRING, "
    "record_value STRING"
)
OFFSET_COMMITS = (
    "commit_id BIGINT, group_name STRING, partition_id BIGINT, next_offset BIGINT, "
    "committed_at TIMESTAMP"
)
PAGE_FETCHES = (
    "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
)
ARCHIVED_MESSAGES = "written_at TIMESTAMP, tweet STRING"
PAGE_FIELDS = (
    "main_title STRING, song_title STRING, artist STRING, type STRING, description STRING, "
    "duration INT"
)
CLEAN_ROWS = (
    "artist STRING, description STRING, device STRING, duration INT, follower INT, "
    "language STRING, location STRING, main_title STRING, song_title STRING, text_status STRING, "
    "timestamp_ms STRING, tweet_id STRING, type STRING, url STRING, user STRING, user_id STRING"
)
LANDED_POSTS = f"batch_ms BIGINT, {CLEAN_ROWS}"

TABLES = {
    "feed_lines": FEED_LINES,
    "track_terms": TRACK_TERMS,
    "topic_records": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "page_fetches": PAGE_FETCHES,
    "archived_messages": ARCHIVED_MESSAGES,
    "landed_posts": LANDED_POSTS,
    "paired_archive": ARCHIVED_MESSAGES,
    "paired_landed": LANDED_POSTS,
}


def names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema string."""
    return tuple(field.split()[0] for field in schema.split(","))


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty file scan, which exposes file metadata columns and launches no tasks."""
    return spark.read.schema(schema).parquet()


PAGE_COLUMNS = names(PAGE_FIELDS)
CLEAN_COLUMNS = names(CLEAN_ROWS)
LANDED_COLUMNS = names(LANDED_POSTS)
RECORD_ID = ("partition_id", "record_offset")
SONG_TYPE = "music.song"
