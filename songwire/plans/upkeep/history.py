"""End-to-end maintenance job that builds a repaired post history, excluding deleted posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.documents import has_key
from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import batch_time, day_of_ms
from songwire.operators.enrichment import build_clean_rows, build_page_index
from songwire.operators.pages import newest_pages
from songwire.operators.posts import latest_versions
from songwire.operators.splits import repartition_if_few_splits
from songwire.plans.upkeep.backfill import repair_lookups
from songwire.plans.upkeep.compaction import deduplicate_posts
from songwire.plans.upkeep.deletions import DeletedIds, PostEraser
from songwire.settings import get_service_host
from songwire.sources.tables import read_table, table_path
from songwire.storage.scratch import checkpointed, new_work_folder
from songwire.storage.tables import SnapshotTable, open_daily_table


class HistoryError(RuntimeError):
    """Raised when the history about to be published contains duplicate posts."""


def history_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table that ``publish_history`` writes under ``path`` for downstream reports."""
    return open_daily_table(
        spark, table_path(path, "landed_posts"), schemas.LANDED_POSTS
    )


def publish_history(
    landed: DataFrame,
    archive: DataFrame,
    records: DataFrame,
    fetches: DataFrame,
    deleted: DeletedIds,
    path: str,
    host: str = DEFAULT_HOST,
) -> SnapshotTable:
    """Publish the latest version of each post across the landed table, the archive and the topic.

    Landed rows are repaired and deduplicated first; raw messages are cleaned with the consumer's
    logic. IDs from delete notices are upserted into ``deleted``, and every post in that table is
    excluded. The output is replaced only once the new rows are validated and fully written, so the
    job is safe to rerun.
    """
    page_index = build_page_index(newest_pages(fetches))
    repaired = deduplicate_posts(
        repair_lookups(landed, page_index).select(*schemas.LANDED_COLUMNS)
    )
    messages = archive.select(
        batch_time("written_at").alias("batch_ms"), "tweet"
    ).union(records.select(batch_time("arrived_at"), "record_value"))
    # Read and parse the messages once for both the replay and delete notice extraction.
    notice_fields = {"notice": F.when(has_key("$.delete"), F.col("tweet"))}
    parsed = checkpointed(
        build_clean_rows(
            repartition_if_few_splits(messages),
            "tweet",
            page_index,
            host,
            keep=["batch_ms"],
            also=notice_fields,
        )
    )
    deleted.note(parsed.select(F.col("notice").alias("tweet")))
    eraser = deleted.eraser(compacted=True)
    cleaned = parsed.drop("notice")
    posts = checkpointed(eraser.posts(latest_versions(repaired.unionByName(cleaned))))
    _validate_history(posts, eraser)
    table = history_table(landed.sparkSession, path)
    table.replace(posts.withColumn("day", day_of_ms(F.col("batch_ms"))))
    return table


def _validate_history(posts: DataFrame, eraser: PostEraser) -> None:
    eraser.verify(posts, "the new history")
    if duplicate_count := posts.groupBy("tweet_id").count().filter("count > 1").count():
        raise HistoryError(
            f"{duplicate_count} posts occur more than once in the new history"
        )


def publish_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of every non-deleted post as a new table partitioned by day."""
    work_dir = new_work_folder(spark, "history")
    table_names = "landed_posts", "archived_messages", "topic_records", "page_fetches"
    tables = (read_table(spark, data_dir, name) for name in table_names)
    deleted = DeletedIds(spark, f"{work_dir}/deleted-ids")
    return publish_history(*tables, deleted, work_dir, get_service_host(spark)).read()
