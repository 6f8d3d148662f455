"""Filter the raw feed and publish matching messages to the topic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.operators.tracking import is_tracked, collect_track_terms
from songwire.schemas import RECORD_ID
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.feeds import stream_landing_folder, stream_polled_lines
from songwire.sources.tables import read_table
from songwire.sources.topics import Delivery, FolderTopic, Topic
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import new_work_folder
from songwire.streaming.runner import start_job


def receipt_folder(spark: SparkSession, path: str) -> AppendFolder:
    """Return the folder that records the topic partition and offset of each published feed line."""
    return AppendFolder(
        spark, path, "line_id BIGINT, partition_id BIGINT, record_offset BIGINT"
    )


def start_producer(
    feed: DataFrame,
    terms: Iterable[str | None],
    topic: Topic,
    settings: StreamSettings,
    receipts: AppendFolder | None = None,
) -> StreamingQuery:
    """Publish each feed ``value`` that matches a tracked term, unchanged and with a null key.

    The raw line is searched and never parsed, so the consumer sees exactly what the feed sent.
    A ``receipt_folder`` requires a feed with ``line_id`` and a folder topic. Receipts are read
    back from the topic, so a failed send produces none and a replay produces identical ones.
    """
    if receipts and not (isinstance(topic, FolderTopic) and "line_id" in feed.columns):
        raise ValueError("receipts need a folder topic and a feed whose lines have ids")
    records = feed.filter(is_tracked(F.col("value"), terms)).select(
        F.lit(None).cast("string").alias("key"),
        "value",
        *(["line_id"] if receipts else []),
    )

    def send_batch(batch_df: DataFrame, batch: Batch) -> dict[str, Delivery | int]:
        deliveries = {"topic": topic.send(batch_df, batch)}
        if receipts:
            deliveries["receipts"] = receipts.append(
                topic.sent(batch, receipts.schema), batch
            )
        return deliveries

    return start_job("producer", records, send_batch, settings, output="topic")


def message_folder(spark: SparkSession, path: str) -> AppendFolder:
    """Return the folder that stores feed messages as ingested, one per row."""
    return AppendFolder(spark, path, "value STRING")


def start_file_intake(
    landing_dir: str, output: AppendFolder, settings: StreamSettings
) -> StreamingQuery:
    """Ingest all messages from the text files in ``landing_dir`` into a ``message_folder``."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        return {"messages": output.append(batch_df, batch)}

    return start_job(
        "intake",
        stream_landing_folder(output.spark, landing_dir, settings),
        write_batch,
        settings,
    )


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the stored feed and return the new topic's keys and values."""
    topic = _drain(spark, data_dir, new_work_folder(spark, "producer"))
    return topic.read().selectExpr("record_key AS key", "record_value AS value")


def producer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published feed line's partition and offset, joined to its value in the topic."""
    work_dir = new_work_folder(spark, "producer")
    receipts = receipt_folder(spark, f"{work_dir}/receipts")
    records = _drain(spark, data_dir, work_dir, receipts).read()
    joined_df = receipts.read().join(records, list(RECORD_ID), "left")
    return joined_df.select("line_id", *RECORD_ID, F.col("record_value").alias("value"))


def _drain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    receipts: AppendFolder | None = None,
) -> FolderTopic:
    settings = build_backlog_settings(spark, work_dir)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    terms = collect_track_terms(read_table(spark, data_dir, "track_terms"))
    feed = stream_polled_lines(spark, data_dir, settings)
    start_producer(feed, terms, topic, settings, receipts).awaitTermination()
    return topic
