"""Reconciliation of the consumer's two outputs: the raw archive and the landed rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.times import day_of, day_of_ms
from songwire.operators.messages import with_post_fields
from songwire.sources.tables import read_for_parsing, read_table
from songwire.storage.scratch import checkpointed

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ("tweet_id", "timestamp_ms", "text_status")


class ReconciliationResult(NamedTuple):
    """The ``unmatched`` post versions and ``daily`` counts of total, unmatched and null-ID rows."""

    unmatched: DataFrame
    daily: DataFrame


def reconcile(archive: DataFrame, landed: DataFrame) -> ReconciliationResult:
    """Find post versions that appear in one output but not in the other on any day.

    Neither output stores offsets, so messages are matched on ID, timestamp and text, and an edit
    counts as a separate version. Both sides are unioned and aggregated, which avoids a null-safe
    join, and only unmatched versions retain their text after the aggregation.
    """
    archived_posts = with_post_fields(archive, "tweet", through="timestamp_ms")
    combined = archived_posts.select(
        *_VERSION_COLUMNS, F.lit("archive").alias("side"), day_of("written_at")
    ).union(
        landed.select(*_VERSION_COLUMNS, F.lit("landed"), day_of_ms(F.col("batch_ms")))
    )
    is_unmatched = F.col("tweet_id").isNotNull() & (F.min("side") == F.max("side"))
    versions = checkpointed(
        combined.toDF(*_VERSION_COLUMNS, "side", "day")
        .groupBy(*_VERSION_COLUMNS, "side", "day")
        .count()
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            F.when(is_unmatched, F.struct(*_VERSION_COLUMNS)).alias("lone"),
            F.collect_list(F.struct("day", "side", "count")).alias("days"),
        )
        .select("lone", "days", F.col("tweet_id").isNull().alias("has_no_id"))
    )
    unmatched = versions.filter("lone IS NOT NULL").selectExpr(
        "array_min(days.day) AS day",
        "if(days[0].side = 'archive', 'landed', 'archive') AS missing_from",
        "lone.*",
        "aggregate(days.count, 0L, (total, copies) -> total + copies) AS copies",
    )
    daily_counts = (
        versions.select("lone", "has_no_id", F.inline("days"))
        .groupBy("day", "side")
        .agg(
            F.expr("sum(count) AS all_rows"),
            F.expr("sum(if(lone IS NULL, 0, count)) AS unmatched_rows"),
            F.expr("sum(if(has_no_id, count, 0)) AS rows_without_id"),
        )
    )
    return ReconciliationResult(unmatched, daily_counts)


def log_daily_reconciliation(reconciliation: ReconciliationResult) -> None:
    for row in sorted(reconciliation.daily.collect()):
        log.info(
            "reconciliation: %s, %s: %d rows, %d unmatched, %d without an id", *row
        )


def archive_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived messages with no matching landed row, and vice versa."""
    archive = read_for_parsing(spark, data_dir, "paired_archive")
    reconciliation = reconcile(archive, read_table(spark, data_dir, "paired_landed"))
    log_daily_reconciliation(reconciliation)
    return reconciliation.unmatched
