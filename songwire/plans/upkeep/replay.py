"""Replay the raw archive to backfill clean rows for days that the clean branch missed."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import day_of
from songwire.operators.enrichment import build_clean_rows, build_page_index
from songwire.operators.messages import with_link
from songwire.operators.pages import newest_pages, get_pages_for_links
from songwire.settings import get_service_host
from songwire.sources.tables import read_for_parsing, read_table
from songwire.storage.folders import read_folder
from songwire.storage.scratch import new_work_folder
from songwire.storage.writing import rebalance_by_partition, overwrite_partitions

log = logging.getLogger(__name__)


def replay_days(
    archive: DataFrame,
    fetches: DataFrame,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
    host: str = DEFAULT_HOST,
) -> dict[date, int]:
    """Write clean rows for a date range to ``path`` and return the row count per day.

    Both bounds are inclusive and optional. Only partitions within the range are overwritten, so a
    replay can be rerun or split into smaller ranges.
    """
    partition_filter = F.lit(True)
    if start_date:
        archive = archive.filter(
            F.col("written_at") >= datetime.combine(start_date, time.min, UTC)
        )
        partition_filter &= F.col("day") >= start_date
    if end_date:
        archive = archive.filter(
            F.col("written_at") <= datetime.combine(end_date, time.max, UTC)
        )
        partition_filter &= F.col("day") <= end_date
    day = day_of("written_at").alias("day")
    if start_date or end_date:
        pages = get_pages_for_links(with_link(archive, "tweet", host), fetches)
    else:
        pages = newest_pages(fetches)
    cleaned = build_clean_rows(
        archive, "tweet", build_page_index(pages), host, keep=[day]
    )
    overwrite_partitions(rebalance_by_partition(cleaned, "day"), path, "day")

    daily_counts = (
        read_replayed(archive.sparkSession, path)
        .filter(partition_filter)
        .groupBy("day")
        .count()
    )
    counts_by_day = dict(sorted(daily_counts.collect()))
    for partition_day, count in counts_by_day.items():
        log.info("replay: stored %d rows for %s", count, partition_day)
    return counts_by_day


def read_replayed(spark: SparkSession, path: str) -> DataFrame:
    """Read all daily partitions that replays have written to ``path``."""
    df = read_folder(spark, path, f"day DATE, {schemas.CLEAN_ROWS}")
    return df.select("day", *schemas.CLEAN_COLUMNS)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw archive into a new table of clean, enriched rows partitioned by day."""
    path = new_work_folder(spark, "replay")
    archive = read_for_parsing(spark, data_dir, "archived_messages")
    fetches = read_table(spark, data_dir, "page_fetches")
    replay_days(archive, fetches, path, host=get_service_host(spark))
    return read_replayed(spark, path)
