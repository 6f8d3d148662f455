"""Batch and streaming readers for stored tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from songwire import schemas
from songwire.operators.splits import repartition_if_few_splits, has_few_splits
from songwire.settings import StreamSettings
from songwire.storage import files
from songwire.storage.folders import AppendFolder, RawArchive
from songwire.storage.tables import SnapshotTable

RAW_ARCHIVE = "raw_archive"


def table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    return f"{data_dir}/{table_name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` from the file or folder ``<data_dir>/<table_name>.parquet``.

    The folder may be a snapshot table written by a maintenance job. The archive falls back to
    ``raw_archive.<format>``, the folder that the consumer appends to.
    """
    path = table_path(data_dir, table_name)
    schema = schemas.TABLES[table_name]
    if table_name == "archived_messages" and not files.exists(spark, path):
        if archive_paths := files.glob_paths(spark, data_dir, f"{RAW_ARCHIVE}.*"):
            return RawArchive(
                spark, archive_paths[0], archive_paths[0].rpartition(".")[2]
            ).read_dated()
    if (snapshot_table := SnapshotTable(spark, path, schema)).exists():
        return snapshot_table.read()
    return spark.read.schema(schema).parquet(path).select(*schemas.names(schema))


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it for parallel parsing if it has few input splits."""
    return repartition_if_few_splits(read_table(spark, data_dir, table_name))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream one of ``schemas.TABLES``, starting from its first file."""
    return stream_files(
        spark, table_path(data_dir, table_name), schemas.TABLES[table_name], settings
    )


def stream_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream a table, repartitioning it for parallel parsing if it has few input splits.

    Batches cannot be measured inside a streaming query, so the decision to repartition is made
    once, based on the table's current size.
    """
    stream = stream_table(spark, data_dir, table_name, settings)
    if has_few_splits(read_table(spark, data_dir, table_name)):
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def stream_append_folder(
    folder: AppendFolder, settings: StreamSettings, glob_filter: str = "*"
) -> DataFrame:
    """Stream an upstream job's output folder, even if that job has not written a batch yet."""
    if not files.exists(folder.spark, folder.path):
        files.make_folder(folder.spark, folder.path)
    return stream_files(
        folder.spark,
        folder.path,
        folder.schema,
        settings,
        folder.file_format,
        glob_filter,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    settings: StreamSettings,
    file_format: str = "parquet",
    glob_filter: str = "*",
) -> DataFrame:
    """Stream files as they arrive in a folder, or read a single file as a one-batch stream.

    Files that do not match ``glob_filter`` are excluded before batches are formed.
    """
    if files.is_file(spark, path):
        # Spark streams only folders and globs, so wrap the file name in a single-alternative glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    reader = spark.readStream.option("maxBytesPerTrigger", settings.max_bytes_per_batch)
    return reader.load(path, file_format, schema, pathGlobFilter=glob_filter)
