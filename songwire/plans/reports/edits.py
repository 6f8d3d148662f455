"""Detect edited posts: records with the same id but different text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.operators.messages import with_post_fields
from songwire.operators.posts import filter_not_null
from songwire.sources.tables import read_for_parsing


def find_edited_posts(records: DataFrame) -> DataFrame:
    """Return posts with multiple text versions, with the version count and first and last text.

    Merging keeps only a post's latest version, so this report records what was overwritten. Each
    version is timestamped by its first arrival, so redelivering an old one does not count as an edit.
    """
    posts = with_post_fields(records, "record_value", through="text_status")
    versions = (
        filter_not_null(posts, "text_status")
        .groupBy("tweet_id", "text_status")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    version_key = F.struct("arrived_at", "text_status")
    histories = versions.groupBy("tweet_id").agg(
        F.count("*").alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_edited_at"),
        F.min(version_key)["text_status"].alias("first_text"),
        F.max(version_key)["text_status"].alias("last_text"),
    )
    return histories.filter(F.col("versions") > 1)


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's edited posts, with their first and latest text."""
    return find_edited_posts(read_for_parsing(spark, data_dir, "topic_records"))
