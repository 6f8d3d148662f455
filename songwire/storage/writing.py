"""Write helpers that count rows in the same pass and add commit markers to completed folders."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from songwire.storage import files

_COMMIT_MARKER_PREFIX = "_ROWS-"


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run ``write_fn`` and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> int:
    """Write Parquet to ``path``, overwriting only the partitions present in ``df``."""
    return write_and_count(
        df,
        lambda writer: (
            writer.option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(path, mode="overwrite", partitionBy=partition_col)
        ),
    )


def repartition_for_write(df: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition ``df`` to write ``num_files`` files, or keep one file per task if None.

    The shuffle is intentional: coalescing would limit upstream parsing to ``num_files`` tasks.
    """
    return df.repartition(num_files) if num_files else df


def rebalance_by_partition(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance each output partition into a few tasks, splitting any that is too large for one."""
    return df.hint("rebalance", *partition_cols)


@dataclass(frozen=True)
class CommittedFolder:
    """A fully written folder. A job that fails mid-write leaves no commit marker."""

    path: str
    rows: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def write_and_commit(
    df: DataFrame,
    folder: files.OwnedFolder,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> CommittedFolder:
    """Write ``df``, then the commit marker: an empty file with the row count in its name."""
    row_count = write_and_count(
        df,
        lambda writer: writer.partitionBy(*partition_by).save(
            folder.path, file_format, **options
        ),
    )
    files.create_text(
        df.sparkSession, f"{folder.path}/{_COMMIT_MARKER_PREFIX}{row_count}"
    )
    return CommittedFolder(folder.path, row_count)


def find_committed_folders(
    spark: SparkSession, parent: str, pattern: str
) -> list[CommittedFolder]:
    """Return the committed folders in ``parent`` matching the glob ``pattern``, sorted by name."""
    marker_paths = files.glob_paths(
        spark, parent, f"{pattern}/{_COMMIT_MARKER_PREFIX}*"
    )
    parsed_markers = (
        path.rpartition(f"/{_COMMIT_MARKER_PREFIX}") for path in marker_paths
    )
    return [
        CommittedFolder(folder, int(row_count))
        for folder, _, row_count in parsed_markers
    ]
