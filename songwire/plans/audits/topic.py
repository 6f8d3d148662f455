"""Audits of topic throughput, continuity and consumer lag. Only batch sizing reads the payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.times import (
    BATCH_INTERVAL_MS,
    batch_time,
    day_of,
    floor_div,
    to_epoch_minutes,
)
from songwire.operators.lookup import join_lookup_table
from songwire.operators.ordered import Ordered
from songwire.schemas import RECORD_ID
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpoint_with_metrics

ARRIVAL_GAP_SECONDS = 600
CATCH_UP_WINDOW_SECONDS = 60

_OFFSETS_PER_BLOCK = 1 << 16
_MICROS_PER_SECOND = 1_000_000


def compute_batch_sizes(
    records: DataFrame, interval_ms: int = BATCH_INTERVAL_MS
) -> DataFrame:
    """Count messages and UTF-8 bytes per non-empty batch, assigning batches by arrival time."""
    return records.groupBy(batch_time("arrived_at", interval_ms).alias("batch_ms")).agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("record_value")), F.lit(0)).alias(
            "value_bytes"
        ),
    )


def check_offset_continuity(
    records: DataFrame, block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count missing offsets, redeliveries and out-of-order arrivals per topic partition.

    A topic partition is too large to sort in one task. Its offsets are split into blocks, each block
    is aggregated into one offset range, and the same aggregation then merges a partition's ranges.
    """
    delivery_counts = records.groupBy(*RECORD_ID).agg(
        F.count("*").alias("deliveries"), F.min("arrived_at").alias("first_at")
    )
    single_offset_ranges = delivery_counts.selectExpr(
        "partition_id",
        "record_offset AS first_offset",
        "record_offset AS last_offset",
        "first_at",
        "first_at AS last_at",
        "1L AS records",
        "deliveries - 1 AS redeliveries",
        *(
            f"0L AS {name}"
            for name in ("gaps", "missing_offsets", "largest_gap", "time_reversals")
        ),
    )
    ranges_with_block = single_offset_ranges.withColumn(
        "block", floor_div(F.col("first_offset"), block_size)
    )
    block_ranges = _merge_offset_ranges(ranges_with_block, "partition_id", "block")
    return _merge_offset_ranges(block_ranges, "partition_id").drop(
        "first_at", "last_at"
    )


def _merge_offset_ranges(offset_ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge disjoint offset ranges per key, counting gaps and time reversals at the boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    offset_delta = F.col("first_offset") - F.lag("last_offset").over(offset_window)
    boundary_checks = offset_ranges.withColumns(
        {
            "skipped": F.coalesce(offset_delta - 1, F.lit(0)),
            "reversed": F.col("first_at") < F.lag("last_at").over(offset_window),
        }
    )
    return boundary_checks.groupBy(*keys).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_at", "first_offset").alias("first_at"),
        F.max_by("last_at", "last_offset").alias("last_at"),
        F.sum("records").alias("records"),
        F.sum("redeliveries").alias("redeliveries"),
        (F.sum("gaps") + F.count_if(F.col("skipped") > 0)).alias("gaps"),
        (F.sum("missing_offsets") + F.sum("skipped")).alias("missing_offsets"),
        F.max(F.greatest("largest_gap", "skipped")).alias("largest_gap"),
        (F.sum("time_reversals") + F.count_if("reversed")).alias("time_reversals"),
    )


def compute_commit_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each commit's lag behind its partition's end offset, and flag offset rewinds.

    Commits and arrivals are unioned into one timeline per partition, where the end offset is a
    running maximum. This avoids joining each commit to all the records that precede it.
    """
    minute = to_epoch_minutes("committed_at")
    consumer_keys = ["group_name", "partition_id"]
    commit_order = ["committed_at", "commit_id"]
    commits_with_previous = (
        Ordered.in_blocks(commits, consumer_keys, commit_order, minute)
        .with_previous("next_offset")
        .rows
    )
    arrivals = records.groupBy(
        "partition_id", F.col("arrived_at").alias("committed_at")
    ).agg(F.max("record_offset").alias("record_offset"))
    is_commit = F.col("commit_id").isNotNull()
    events = commits_with_previous.unionByName(arrivals, allowMissingColumns=True)
    timeline = Ordered.in_blocks(
        events, ["partition_id"], ["committed_at", is_commit], minute
    )
    end_offsets = timeline.with_running(
        "end_offset", F.max, F.col("record_offset") + 1
    ).rows
    offset_lag = F.col("end_offset") - F.col("next_offset")
    is_rewind = F.col("next_offset") < F.col("previous.next_offset")
    return end_offsets.filter(is_commit).select(
        "commit_id",
        "group_name",
        "partition_id",
        "committed_at",
        "end_offset",
        F.when(offset_lag < 0, 0).otherwise(offset_lag).alias("offsets_behind"),
        F.coalesce(is_rewind, F.lit(False)).alias("rewound"),
    )


def find_arrival_gaps(records: DataFrame) -> DataFrame:
    """Find arrival gaps longer than ten minutes and count the records in the minute after each."""
    arrivals = records.select(
        *RECORD_ID, "arrived_at", to_epoch_minutes("arrived_at").alias("minute")
    )
    minute_bounds = arrivals.groupBy("minute").agg(
        F.min("arrived_at").alias("silent_to"), F.max("arrived_at").alias("last_at")
    )
    timeline = Ordered.in_blocks(minute_bounds, [], ["minute"], day_of("silent_to"))
    gaps = timeline.with_running(
        "silent_from", F.max, F.col("last_at"), inclusive=False
    ).rows
    gap_micros = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    # A catch-up window spans its starting minute and the next, and no two windows share a minute.
    window_minutes = F.array("minute", F.col("minute") + 1)
    catch_up_minutes = gaps.filter(
        gap_micros > ARRIVAL_GAP_SECONDS * _MICROS_PER_SECOND
    ).select("silent_from", "silent_to", F.explode(window_minutes).alias("minute"))
    micros_since_gap = F.unix_micros("arrived_at") - F.unix_micros("silent_to")
    return (
        join_lookup_table(
            arrivals, checkpoint_with_metrics(catch_up_minutes), ["minute"], "inner"
        )
        .filter(micros_since_gap < CATCH_UP_WINDOW_SECONDS * _MICROS_PER_SECOND)
        .groupBy(
            "silent_from",
            "silent_to",
            floor_div(gap_micros, _MICROS_PER_SECOND).alias("silent_seconds"),
        )
        .agg(F.count_distinct(*RECORD_ID).alias("rush_records"))
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages and bytes per 5-second batch of the topic, for sizing the consumer."""
    return compute_batch_sizes(read_table(spark, data_dir, "topic_records"))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries and out-of-order arrivals per topic partition."""
    return check_offset_continuity(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit, and flag offset rewinds."""
    return compute_commit_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "topic_records"),
    )


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic outages and the size of the catch-up burst after each."""
    return find_arrival_gaps(read_table(spark, data_dir, "topic_records"))
