"""Quarantine messages that would otherwise be silently written as empty or incomplete rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire import schemas
from songwire.operators.messages import with_rejection_reason
from songwire.operators.splits import repartition_if_few_splits
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import stream_table
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import cached, new_work_folder
from songwire.streaming.runner import start_job


class Quarantine:
    """Routes each topic record to exactly one of two folders.

    ``accepted`` is itself a folder topic that any other job can consume. ``rejected`` adds a
    ``reason`` to each record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.accepted = AppendFolder(spark, f"{path}/accepted", schemas.TOPIC_RECORDS)
        self.rejected = AppendFolder(
            spark, f"{path}/rejected", f"{schemas.TOPIC_RECORDS}, reason STRING"
        )

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def route_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            with cached(
                with_rejection_reason(
                    repartition_if_few_splits(batch_df), "record_value"
                )
            ) as checked_df:
                valid_df = checked_df.filter(F.col("reason").isNull()).drop("reason")
                invalid_df = checked_df.filter(F.col("reason").isNotNull())
                return {
                    "accepted": self.accepted.append(valid_df, batch),
                    "rejected": self.rejected.append(invalid_df, batch),
                }

        return start_job("quarantine", records, route_batch, settings)

    def read(self) -> DataFrame:
        return self.rejected.read().select(*schemas.RECORD_ID, "reason", "record_value")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored topic and return the rejected records with their rejection reasons."""
    work_dir = new_work_folder(spark, "quarantine")
    settings = build_backlog_settings(spark, work_dir)
    job = Quarantine(spark, work_dir)
    records = stream_table(spark, data_dir, "topic_records", settings)
    job.start(records, settings).awaitTermination()
    return job.read()
