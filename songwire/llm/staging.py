"""Intermediate tables staged in the cluster's shared folder, where they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from songwire.storage.files import OwnedFolder
from songwire.storage.scratch import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back.

    Shuffle files are no longer needed once the table is written. They are cleaned up immediately,
    as they would otherwise fill the executors' disks until the next garbage collection.
    """
    spark = frame.sparkSession
    path = OwnedFolder(spark, folder or get_shared_folder(spark), "table").path
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        frame.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a version of ``written`` whose tables are deleted when the context exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "tables")
    try:
        yield partial(written, folder=folder.path)
    finally:
        folder.remove()
