"""Run the producer and consumer in a single process."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from songwire.operators.tracking import collect_track_terms
from songwire.schemas import CLEAN_COLUMNS
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.feeds import stream_polled_lines
from songwire.sources.tables import read_table
from songwire.sources.topics import FolderTopic, Topic, open_stored_topic
from songwire.storage.folders import AppendFolder, CleanDatasets, RawArchive
from songwire.storage.scratch import new_work_folder
from songwire.streaming.commits import CommitLog
from songwire.streaming.consumer import start_consumer
from songwire.streaming.enrichers import Enricher, create_static_enricher
from songwire.streaming.producer import start_producer
from songwire.streaming.progress import ProgressLog
from songwire.streaming.runner import run_jobs


def run_producer_and_consumer(
    feed: DataFrame,
    terms: Iterable[str | None],
    topic: Topic,
    settings: StreamSettings,
    *,
    archive: RawArchive | None,
    datasets: CleanDatasets | None,
    enricher: Enricher | None,
    commits: CommitLog | None = None,
    receipts: AppendFolder | None = None,
    in_step: bool = False,
) -> None:
    """Stream the feed through the topic to both outputs, until stopped or drained.

    The producer and consumer share only the topic and use separate checkpoints, so either can be
    resumed independently. The consumer starts at the earliest offsets so that it misses no records.
    """
    run_jobs(
        settings,
        lambda: start_producer(feed, terms, topic, settings, receipts),
        lambda: start_consumer(
            topic,
            settings,
            archive=archive,
            datasets=datasets,
            enricher=enricher,
            commits=commits,
            start="earliest",
            in_step=in_step,
        ),
    )


def feed_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through a new topic into new clean datasets and return their rows."""
    work_dir = new_work_folder(spark, "end-to-end")
    settings = build_backlog_settings(spark, work_dir)
    datasets = CleanDatasets(spark, f"{work_dir}/clean")
    run_producer_and_consumer(
        stream_polled_lines(spark, data_dir, settings),
        collect_track_terms(read_table(spark, data_dir, "track_terms")),
        FolderTopic(spark, f"{work_dir}/topic"),
        settings,
        archive=RawArchive(spark, f"{work_dir}/raw"),
        datasets=datasets,
        enricher=create_static_enricher(spark, data_dir),
    )
    return datasets.read().select(*CLEAN_COLUMNS)


def batch_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, rates, duration, offsets and errors per batch and output, recorded while
    the producer drains the stored feed and the consumer drains the stored topic."""
    work_dir = new_work_folder(spark, "progress")
    settings = build_backlog_settings(spark, work_dir, progress=f"{work_dir}/progress")
    with ProgressLog(spark, settings.progress).listening() as progress:
        run_jobs(
            settings,
            lambda: start_producer(
                stream_polled_lines(spark, data_dir, settings),
                collect_track_terms(read_table(spark, data_dir, "track_terms")),
                FolderTopic(spark, f"{work_dir}/topic"),
                settings,
            ),
            lambda: start_consumer(
                open_stored_topic(spark, data_dir),
                settings,
                archive=RawArchive(spark, f"{work_dir}/raw"),
                datasets=CleanDatasets(spark, f"{work_dir}/clean"),
                enricher=create_static_enricher(spark, data_dir),
                start="earliest",
            ),
        )
    return progress.report()
