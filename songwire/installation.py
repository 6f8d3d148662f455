"""Resolve the pipeline's sources and sinks from its configuration."""

from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from songwire.config import Config
from songwire.operators.tracking import collect_track_terms
from songwire.plans.upkeep.crawling import open_fetch_log
from songwire.plans.upkeep.deletions import DeletedIds
from songwire.sources.feeds import stream_landing_folder, stream_polled_lines
from songwire.sources.tables import RAW_ARCHIVE, read_table, table_path
from songwire.sources.topics import FOLDER_PARTITIONS, FolderTopic, KafkaTopic, Topic
from songwire.storage.folders import AppendFolder, CleanDatasets, RawArchive
from songwire.streaming.commits import CommitLog
from songwire.streaming.enrichers import (
    Enricher,
    LiveEnricher,
    SnapshotEnricher,
    failure_table,
    create_fetch_log_enricher,
)
from songwire.streaming.page_snapshot import PageSnapshot
from songwire.streaming.producer import receipt_folder

Output = TypeVar("Output")


class Installation:
    """Provides the configured sources and sinks. Paths default to the ``data`` directory, using
    the table names that queries expect, so one job's output is the next job's input."""

    def __init__(self, spark: SparkSession, config: Config):
        self.spark = spark
        self.config = config
        self.host = config.host
        self.settings = config.stream

    def path(self, name: str) -> str:
        return f"{self.config.data}/{name}"

    def open(self, factory: Callable[[SparkSession, str], Output], name: str) -> Output:
        """Open a job's output in the ``data`` directory."""
        return factory(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.config.data, name)

    def feed(self) -> DataFrame:
        if self.config.feed.landing:
            return stream_landing_folder(
                self.spark, self.config.feed.landing, self.settings
            )
        return stream_polled_lines(self.spark, self.config.data, self.settings)

    def terms(self) -> Iterable[str]:
        configured_terms = self.config.feed.terms
        return (
            collect_track_terms(self.table("track_terms"))
            if configured_terms is None
            else configured_terms
        )

    def topic(self) -> Topic:
        topic_config = self.config.topic
        if topic_config.servers:
            return KafkaTopic(
                self.spark,
                topic_config.servers,
                topic_config.name,
                topic_config.partitions,
                topic_config.options,
            )
        path = topic_config.path or table_path(self.config.data, "topic_records")
        return FolderTopic(
            self.spark, path, topic_config.partitions or FOLDER_PARTITIONS
        )

    def records(self, job_name: str) -> DataFrame:
        """Stream the topic from the job's checkpoint, or else the configured starting offsets."""
        return self.topic().stream(job_name, self.settings, self.config.topic.start)

    def archive(self) -> RawArchive:
        output_config = self.config.output
        path = output_config.archive or table_path(
            self.config.data, RAW_ARCHIVE, output_config.archive_format
        )
        return RawArchive(self.spark, path, output_config.archive_format)

    def archived_messages(self) -> DataFrame:
        if self.config.output.archive:
            return self.archive().read_dated()
        return self.table("archived_messages")

    def datasets(self) -> CleanDatasets:
        path = self.config.output.clean or table_path(self.config.data, "landed_posts")
        return CleanDatasets(self.spark, path)

    def fetches(self) -> AppendFolder:
        return open_fetch_log(self.spark, table_path(self.config.data, "page_fetches"))

    def page_snapshot(self) -> PageSnapshot:
        return self.open(PageSnapshot, "page-snapshot")

    def commits(self) -> CommitLog:
        path = self.config.output.commits or table_path(
            self.config.data, "offset_commits"
        )
        return CommitLog(self.spark, path, self.config.topic.group)

    def receipts(self) -> AppendFolder | None:
        """Return the receipt log, or None for a landing feed (no IDs) or Kafka (no offsets reported)."""
        if self.config.feed.landing or self.config.topic.servers:
            return None
        return self.open(receipt_folder, "receipts")

    def deleted_ids(self) -> DeletedIds:
        return self.open(DeletedIds, "deleted-ids")

    def enricher(self, job_name: str) -> Enricher:
        """Build the enricher. In ``fetches`` mode, a job keeps its own snapshot next to its checkpoint."""
        pages_config = self.config.pages
        if pages_config.source == "live":
            tables = self.page_snapshot(), self.open(failure_table, "fetch-failures")
            return LiveEnricher(
                self.config.fetcher,
                self.fetches(),
                *tables,
                pages_config.max_age_seconds,
            )
        if pages_config.source == "snapshot":
            return SnapshotEnricher(
                self.page_snapshot(), self.host, pages_config.refresh_seconds
            )
        snapshot_dir = f"{self.settings.checkpoint_of(job_name)}-pages"
        return create_fetch_log_enricher(
            self.fetches(), snapshot_dir, self.host, pages_config.refresh_seconds
        )
