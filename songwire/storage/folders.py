"""Idempotent folder sinks for streaming jobs: replaying a batch does not create duplicates."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.storage import files
from songwire.storage.writing import (
    CommittedFolder,
    find_committed_folders,
    repartition_for_write,
    overwrite_partitions,
    write_and_commit,
)

# Spark 4.1 bundles the Avro file format; only its short name requires the optional module.
_FULL_FORMAT_NAMES = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. A batch replayed after a restart has the same identity.

    Attributes:
        writer: Distinguishes jobs that write to the same folder.
        time_ms: Time of the batch's first attempt, in epoch milliseconds.
        files: Number of files the batch adds to an output; None or 0 for one per task.
    """

    writer: str
    time_ms: int
    files: int | None = None

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.time_ms}"


def file_batch_time() -> Column:
    """Extract the batch time from a row's ``AppendFolder`` file name, or null for other files."""
    return F.regexp_extract("_metadata.file_name", r"\Abatch-([0-9]+)-", 1).try_cast(
        "bigint"
    )


def build_glob_since_batch(time_ms: int) -> str:
    """Build a glob that excludes only ``AppendFolder`` files from batches before ``time_ms``."""
    start_prefix = f"batch-{time_ms}"
    patterns = [f"{start_prefix}*"]
    for index, char in enumerate(start_prefix):
        excluded_chars = f"0-{char}" if char.isdigit() else char
        patterns.append(f"{start_prefix[:index]}[!{excluded_chars}]*")
    return "{" + ",".join(patterns) + "}"


def read_folder(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an output folder, returning an empty DataFrame if no batch has written rows yet."""
    if not files.exists(spark, path):
        return schemas.empty(spark, schema)
    return spark.read.load(path, file_format, schema)


class AppendFolder:
    """A flat folder to which each batch appends its files exactly once.

    A batch is written and committed in a hidden staging folder, then its files are moved into
    place. A replay that finds the commit marker moves only the remaining files. Each file appears
    atomically under a single name, so a downstream stream can read the folder without duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = _FULL_FORMAT_NAMES.get(file_format, file_format)
        self._staging = f"{path}/_staging"
        self._own_stages: dict[Batch, files.OwnedFolder] = {}

    def append(self, df: DataFrame, batch: Batch) -> int:
        """Append a batch and return its row count. An empty batch adds no files.

        If the batch is already staged, ``df`` is not evaluated.
        """
        staged = self.staged(batch)
        if staged is None:
            staging_folder = files.OwnedFolder(self.spark, self._staging, batch.name)
            self._own_stages[batch] = staging_folder
            staged = write_and_commit(
                repartition_for_write(df, batch.files), staging_folder, self.file_format
            )
        if staged.rows:
            prefix = f"{self.path}/batch-{batch.time_ms}-"
            part_files = files.glob_paths(self.spark, staged.path, "part-*")
            files.rename_all(
                self.spark,
                {path: prefix + posixpath.basename(path) for path in part_files},
            )
        # Only a writer's latest batch can be replayed, and an empty one needs no replay protection.
        for staged_batch in list(self._own_stages):
            if staged_batch.writer == batch.writer and (
                staged_batch != batch or not staged.rows
            ):
                self._own_stages.pop(staged_batch).remove()
        return staged.rows

    def staged(self, batch: Batch) -> CommittedFolder | None:
        """Return the staging folder committed by a previous attempt at ``batch``, if any."""
        return next(
            iter(find_committed_folders(self.spark, self._staging, f"{batch.name}-*")),
            None,
        )

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.path, self.schema, self.file_format)

    def read_batch(self, batch: Batch, schema: str) -> DataFrame:
        paths = files.glob_paths(self.spark, self.path, f"batch-{batch.time_ms}-*")
        return self.spark.read.load(paths, self.file_format, schema)


class RawArchive(AppendFolder):
    """An archive of all raw messages, stored unmodified in a single ``tweet`` column."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "avro"):
        super().__init__(spark, path, "tweet STRING", file_format)

    def read_dated(self) -> DataFrame:
        """Read messages with their batch time, for use by maintenance jobs.

        The time is derived from file names, so filtering on it skips files without opening them.
        """
        return self.read().select(
            F.timestamp_millis(file_batch_time()).alias("written_at"), "tweet"
        )


class CleanDatasets:
    """One Parquet dataset of cleaned rows per batch, named ``batch_ms=<batch time>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch: Batch) -> int:
        """Overwrite a batch's partition and return its row count. An empty batch writes nothing."""
        batch_df = repartition_for_write(df, batch.files).withColumn(
            "batch_ms", F.lit(batch.time_ms)
        )
        return overwrite_partitions(batch_df, self.path, "batch_ms")

    def read(self) -> DataFrame:
        """Read all datasets as the landed posts table used by reports."""
        landed_df = read_folder(self.spark, self.path, schemas.LANDED_POSTS)
        return landed_df.select(*schemas.LANDED_COLUMNS)
