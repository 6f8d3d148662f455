"""Compact the consumer's small output files into a few large files per daily partition."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.times import day_of, day_of_ms
from songwire.operators.lookup import prefilter_by_keys
from songwire.operators.posts import filter_not_null, latest_versions
from songwire.sources.tables import read_table, table_path
from songwire.storage.scratch import checkpoint_with_metrics, new_work_folder
from songwire.storage.tables import SnapshotTable, open_daily_table


class PostTables(NamedTuple):
    posts: SnapshotTable
    no_id: SnapshotTable


def post_tables(spark: SparkSession, path: str) -> PostTables:
    """Open the tables that ``write_compact_posts`` writes under ``path``."""
    return PostTables(
        posts=open_daily_table(
            spark, table_path(path, "landed_posts"), schemas.LANDED_POSTS
        ),
        no_id=open_daily_table(
            spark, table_path(path, "rows_without_id"), schemas.LANDED_POSTS
        ),
    )


def message_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table that ``write_compact_messages`` writes at ``path``."""
    return open_daily_table(
        spark, path, "first_written_at TIMESTAMP, tweet STRING, copies BIGINT"
    )


def to_archive_rows(compacted: DataFrame) -> DataFrame:
    """Convert ``message_table`` rows to the archive schema, for jobs that read an archive."""
    return compacted.select(F.col("first_written_at").alias("written_at"), "tweet")


def deduplicate_posts(landed: DataFrame) -> DataFrame:
    """Return one row per post, preferring a successful page lookup, then the latest version."""
    flagged = landed.withColumn("has_page", F.col("main_title").isNotNull())
    return latest_versions(flagged, "has_page").drop("has_page")


def write_compact_posts(landed: DataFrame, path: str) -> PostTables:
    """Write deduplicated posts and rows with a null ID to separate tables under ``path``.

    Most posts are already unique, so the IDs are scanned first and only duplicated posts go
    through ``deduplicate_posts``.
    """
    tables = post_tables(landed.sparkSession, path)
    day = day_of_ms(F.col("batch_ms"))
    posts = filter_not_null(landed, "tweet_id")
    duplicate_ids = checkpoint_with_metrics(
        posts.groupBy("tweet_id").count().filter("count > 1").drop("count")
    )
    deduplicated_posts = deduplicate_posts(
        prefilter_by_keys(posts, duplicate_ids, "tweet_id")
    )
    unique_posts = prefilter_by_keys(posts, duplicate_ids, "tweet_id", "anti")
    tables.posts.replace(
        unique_posts.unionByName(deduplicated_posts).withColumn("day", day)
    )
    tables.no_id.replace(
        landed.filter(F.col("tweet_id").isNull()).withColumn("day", day)
    )
    return tables


def write_compact_messages(archive: DataFrame, path: str) -> SnapshotTable:
    """Write distinct non-empty messages with occurrence counts, partitioned by first-seen day."""
    table = message_table(archive.sparkSession, path)
    distinct_messages = (
        archive.filter(F.col("tweet") != "")
        .groupBy("tweet")
        .agg(
            F.min("written_at").alias("first_written_at"), F.count("*").alias("copies")
        )
    )
    table.replace(distinct_messages.withColumn("day", day_of("first_written_at")))
    return table


def compact_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed posts into a new deduplicated table partitioned by day."""
    landed = read_table(spark, data_dir, "landed_posts")
    return write_compact_posts(
        landed, new_work_folder(spark, "compact-landed")
    ).posts.read()


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw archive into daily partitions, removing duplicates left by replays."""
    archive = read_table(spark, data_dir, "archived_messages")
    return write_compact_messages(
        archive, new_work_folder(spark, "compact-archive")
    ).read()
