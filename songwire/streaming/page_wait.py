"""Enrich messages through an interval join with a stream of pages fetched shortly afterwards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire import schemas
from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import MINUTE_MS, floor_div
from songwire.operators.lookup import join_lookup_table
from songwire.operators.messages import get_linked_records
from songwire.operators.ordered import join_as_of
from songwire.operators.pages import extract_page_fields
from songwire.operators.posts import filter_not_null
from songwire.settings import StreamSettings, build_backlog_settings, get_service_host
from songwire.sources.tables import stream_for_parsing, stream_table
from songwire.storage.clustered import ClusteredTable, collect_clusters
from songwire.storage.folders import Batch
from songwire.storage.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    new_work_folder,
)
from songwire.streaming.runner import start_job

WAIT_MICROS = 10 * MINUTE_MS * 1000

_RECORD_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, url STRING, arrived_at TIMESTAMP"
)
_MATCHED_PAGE_SCHEMA = "fetched_at TIMESTAMP, fetch_id BIGINT, song_title STRING, artist STRING, duration INT"
_RECORD_COLUMNS = schemas.names(_RECORD_SCHEMA)
_MATCHED_PAGE_COLUMNS = schemas.names(_MATCHED_PAGE_SCHEMA)


class PageIntervalJoin:
    """Joins each linked record to the first page fetched for it within ten minutes after arrival.

    A stream-stream join would pair every record of a popular link with every fetch of it, and its
    watermark would drop rows when one stream runs ahead. Instead, each record is written
    immediately and updated whenever a batch contains an earlier match. Both tables are clustered
    into time buckets as wide as the join interval, and a batch reads only those it can affect.
    """

    def __init__(self, spark: SparkSession, path: str):
        pages_schema = f"url STRING, {_MATCHED_PAGE_SCHEMA}"
        records_schema = f"{_RECORD_SCHEMA}, {_MATCHED_PAGE_SCHEMA}"
        self.pages = ClusteredTable(
            spark,
            f"{path}/pages",
            pages_schema,
            ["fetch_id"],
            DataFrame.distinct,
            _time_bucket("fetched_at"),
        )
        self.records = ClusteredTable(
            spark,
            f"{path}/records",
            records_schema,
            schemas.RECORD_ID,
            _keep_earliest_page,
            _time_bucket("arrived_at"),
        )

    def start(
        self,
        records: DataFrame,
        fetches: DataFrame,
        settings: StreamSettings,
        host: str = DEFAULT_HOST,
    ) -> StreamingQuery:
        pages = extract_page_fields(fetches).select("url", *_MATCHED_PAGE_COLUMNS)
        combined_df = get_linked_records(records, host).unionByName(
            pages, allowMissingColumns=True
        )
        return start_job("page-wait", combined_df, self._update, settings)

    def read(self) -> DataFrame:
        """Return all linked records. ``fetch_id`` is null for pending or unmatched records."""
        return (
            self.records.read().drop("arrived_at", "fetched_at").fillna({"duration": 0})
        )

    def _update(self, batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        new_rows = checkpointed(batch_df)
        records = new_records = filter_not_null(new_rows, "arrived_at").select(
            *_RECORD_COLUMNS
        )
        pages = new_pages = filter_not_null(new_rows, "fetched_at").select(
            "url", *_MATCHED_PAGE_COLUMNS
        )
        if self.pages.exists():
            buckets = collect_clusters(
                new_records, _explode_time_buckets("arrived_at", 0, 1)
            )
            pages = pages.unionByName(self.pages.read_clusters(buckets))
        if self.records.exists():
            records = records.unionByName(self._waiting_for(new_pages))
        joined_df = _join_timely_pages(records.distinct(), pages)
        return {
            "records": self.records.upsert(joined_df),
            "pages": self.pages.upsert(new_pages),
        }

    def _waiting_for(self, pages: DataFrame) -> DataFrame:
        """Return the stored records for which ``pages`` may contain a first or earlier match."""
        candidates = pages.select(
            "url",
            "fetched_at",
            _explode_time_buckets("fetched_at", -1, 0).alias("slot"),
        )
        earliest_fetches = checkpoint_with_metrics(
            candidates.groupBy("url", "slot").agg(F.min("fetched_at").alias("offer"))
        )
        stored_df = self.records.read_clusters(
            collect_clusters(earliest_fetches.frame, F.col("slot"))
        )
        bucketed_df = stored_df.withColumn("slot", _time_bucket("arrived_at"))
        versions = join_lookup_table(
            bucketed_df, earliest_fetches, ["url", "slot"], "inner"
        ).groupBy(*_RECORD_COLUMNS)
        needs_rejoin = F.coalesce(F.min("fetched_at") >= F.min("offer"), F.lit(True))
        return (
            versions.agg(needs_rejoin.alias("is_open"))
            .filter("is_open")
            .drop("is_open")
        )


def _time_bucket(time_col: str) -> Column:
    return floor_div(F.unix_micros(time_col), WAIT_MICROS)


def _explode_time_buckets(time_col: str, start: int, end: int) -> Column:
    """Explode into buckets ``start`` through ``end``, relative to the bucket of ``time_col``."""
    return F.explode(
        F.sequence(_time_bucket(time_col) + start, _time_bucket(time_col) + end)
    )


def _join_timely_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    joined_df = join_as_of(
        records,
        pages,
        key="url",
        row_time="arrived_at",
        event_time="fetched_at",
        tiebreak="fetch_id",
        forward=True,
    )
    within_interval = (
        F.unix_micros("event.fetched_at") - F.unix_micros("arrived_at") <= WAIT_MICROS
    )
    bounded_df = joined_df.withColumn("event", F.when(within_interval, F.col("event")))
    return bounded_df.select(*_RECORD_COLUMNS, "event.*")


def _keep_earliest_page(records: DataFrame) -> DataFrame:
    matched_page = F.when(
        F.col("fetch_id").isNotNull(), F.struct(*_MATCHED_PAGE_COLUMNS)
    )
    earliest_matches = records.groupBy(*_RECORD_COLUMNS).agg(
        F.min(matched_page).alias("answer")
    )
    return earliest_matches.select(*_RECORD_COLUMNS, "answer.*")


def stream_page_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored topic's linked records to their first page within the join interval."""
    work_dir = new_work_folder(spark, "page-wait")
    settings = build_backlog_settings(spark, work_dir)
    job = PageIntervalJoin(spark, work_dir)
    records = stream_table(spark, data_dir, "topic_records", settings)
    fetches = stream_for_parsing(spark, data_dir, "page_fetches", settings)
    job.start(records, fetches, settings, get_service_host(spark)).awaitTermination()
    return job.read()
