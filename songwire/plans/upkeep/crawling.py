"""Find shared links whose pages are missing or stale, and fetch them."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import SECOND_MS, floor_div, now_ms
from songwire.operators.messages import get_linked_records
from songwire.operators.pages import (
    FETCH_ORDER,
    MAX_PAGE_AGE_SECONDS,
    is_successful_fetch,
    retry_backoff_ms,
)
from songwire.settings import get_service_host
from songwire.sources.tables import read_table
from songwire.sources.web import Fetcher
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import checkpoint_with_metrics, new_work_folder
from songwire.storage.tables import publish_snapshot

log = logging.getLogger(__name__)


def find_links_without_page(
    records: DataFrame, fetches: DataFrame, host: str = DEFAULT_HOST
) -> DataFrame:
    """Return shared links with no successful fetch, with their record counts and past attempts."""
    missing = _get_link_status(records, fetches, host).filter(F.col("page_at").isNull())
    return missing.selectExpr(
        "url",
        "records AS waiting_records",
        "first_seen_at",
        "attempts",
        "last_attempt_at",
        "last_status",
    )


def find_links_with_stale_page(
    records: DataFrame,
    fetches: DataFrame,
    max_age_seconds: float = MAX_PAGE_AGE_SECONDS,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Return links shared more than ``max_age_seconds`` after their latest successful fetch.

    Titles can change, so those posts may have landed with an outdated title.
    """
    stale = _get_link_status(records, fetches, host).filter(
        F.col("age_seconds") > max_age_seconds
    )
    return stale.select("url", "records", "last_seen_at", "page_at", "age_seconds")


def _get_link_status(records: DataFrame, fetches: DataFrame, host: str) -> DataFrame:
    """Join share statistics to fetch history, pre-aggregating both sides to one row per URL."""
    share_stats = (
        get_linked_records(records, host)
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )
    fetch_stats = fetches.groupBy("url").agg(
        F.max(F.when(is_successful_fetch(), F.col("fetched_at"))).alias("page_at"),
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        F.max_by("http_status", F.struct(*FETCH_ORDER)).alias("last_status"),
    )
    age_seconds = floor_div(
        F.unix_millis("last_seen_at") - F.unix_millis("page_at"), SECOND_MS
    )
    links = share_stats.join(fetch_stats, "url", "left").fillna({"attempts": 0})
    return links.withColumn("age_seconds", age_seconds)


def open_fetch_log(spark: SparkSession, path: str) -> AppendFolder:
    """Open the page fetch log as a folder that fetchers append to."""
    return AppendFolder(spark, path, schemas.PAGE_FETCHES)


def fetch_due_pages(
    records: DataFrame,
    fetches: AppendFolder,
    fetcher: Fetcher,
    max_age_seconds: float = MAX_PAGE_AGE_SECONDS,
    slice_links: int = 100_000,
) -> int:
    """Fetch the links in ``records`` whose page in the fetch log is missing or stale.

    Each distinct link is fetched once, and failed links are skipped until their retry backoff
    expires. Responses are appended to the log in slices of about ``slice_links`` links, so an
    interrupted run keeps its completed slices. Returns the number of attempts.
    """
    max_backoff_ms = int(max_age_seconds * SECOND_MS)
    backoff_ms = retry_backoff_ms(
        F.col("last_status"), F.col("attempts"), max_backoff_ms
    )
    last_attempt_failed = ~F.col("last_attempt_at").eqNullSafe(F.col("page_at"))
    in_backoff = last_attempt_failed & (
        F.unix_millis("last_attempt_at") + backoff_ms > now_ms()
    )
    is_due = (
        F.col("page_at").isNull() | (F.col("age_seconds") > max_age_seconds)
    ) & ~in_backoff
    due_links = checkpoint_with_metrics(
        _get_link_status(records, fetches.read(), fetcher.host)
        .filter(is_due)
        .select("url")
    )
    attempts = 0
    num_slices = math.ceil(due_links.rows / slice_links)
    for slice_index in range(num_slices):
        links = due_links.frame.filter(
            F.pmod(F.xxhash64("url"), num_slices) == slice_index
        )
        attempts += fetches.append(fetcher.fetch(links), Batch("fetcher", now_ms()))
        log.info(
            "fetch: stored %d attempts after slice %d of %d",
            attempts,
            slice_index + 1,
            num_slices,
        )
    return attempts


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new crawl frontier containing the topic's links with no successful fetch."""
    records = read_table(spark, data_dir, "topic_records")
    fetches = read_table(spark, data_dir, "page_fetches")
    frontier = find_links_without_page(records, fetches, get_service_host(spark))
    return publish_snapshot(frontier, new_work_folder(spark, "frontier")).read()


def stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's links shared more than a day after their latest successful fetch."""
    records = read_table(spark, data_dir, "topic_records")
    fetches = read_table(spark, data_dir, "page_fetches")
    return find_links_with_stale_page(records, fetches, host=get_service_host(spark))
