"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 32


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # Resolve the full class name at once; dotted access would search every jar for each component.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def rename_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files concurrently, since each rename is a copy on an object store."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        map_fn = pool.map if len(targets) > 1 else map
        list(map_fn(partial(rename, spark), targets, targets.values()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new text file, raising an error if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder owned by this run. A run can delete only the folders it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
