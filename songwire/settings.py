"""Configuration shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import BATCH_INTERVAL_MS

HOST_SETTING = "spark.songwire.host"

_MEBIBYTE = 1024 * 1024
_BACKLOG_BYTES_PER_CORE = 256 * _MEBIBYTE


@dataclass(frozen=True)
class StreamSettings:
    """Settings shared by all streaming jobs. The defaults are tuned for a live feed.

    Attributes:
        checkpoint: Checkpoint root. Each job stores its offsets and state under its own name.
        interval_ms: Trigger interval, measured between the starts of consecutive micro-batches.
        drain: Process the currently available data and stop, instead of running indefinitely.
        files_per_batch: Files written to each output per batch; None or 0 for one per task.
        max_bytes_per_batch: Read limit for file sources. A batch always reads at least one file.
        max_records_per_batch: Read limit for broker sources.
        progress: Optional directory for per-batch progress records.
    """

    checkpoint: str
    interval_ms: int = BATCH_INTERVAL_MS
    drain: bool = False
    files_per_batch: int | None = 1
    max_bytes_per_batch: int = 128 * _MEBIBYTE
    max_records_per_batch: int = 10_000
    progress: str | None = None

    def checkpoint_of(self, job_name: str) -> str:
        return f"{self.checkpoint}/{job_name}"


def get_service_host(spark: SparkSession) -> str:
    """Return the music service host for the predefined queries from the session config."""
    return spark.conf.get(HOST_SETTING, DEFAULT_HOST)


def build_backlog_settings(
    spark: SparkSession, work_dir: str, progress: str | None = None
) -> StreamSettings:
    """Build settings to drain a backlog in cluster-sized batches, writing one file per task."""
    return StreamSettings(
        checkpoint=f"{work_dir}/checkpoints",
        drain=True,
        files_per_batch=None,
        max_bytes_per_batch=_BACKLOG_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        progress=progress,
    )
