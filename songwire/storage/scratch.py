"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from songwire.storage.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="songwire-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for one run's outputs."""
    return OwnedFolder(spark, get_shared_folder(spark), label).path


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its exact row count and an upper bound on in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast and broadcast joins are enabled."""
        threshold = self.frame.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size_bytes <= BROADCAST_BYTES and not threshold.startswith("-")

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if ``fits_broadcast`` is true."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of columns or rename them; the measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and truncate its lineage, for results read more than once."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``frame``, collecting its size and any aggregate ``metrics`` in the same pass."""
    return _materialize_with_metrics(checkpointed, frame, **metrics)


@contextmanager
def iteration_steps(spark: SparkSession) -> Iterator[Callable[..., Measured]]:
    """Yield a ``checkpoint_with_metrics`` equivalent for iterative self-joins.

    A checkpoint keeps the optimizer's size estimate, and each join multiplies the estimates of its
    inputs. After a dozen iterations the estimate has millions of digits and planning hangs. Each
    step is instead written as Parquet, whose size is known. The data is deleted on context exit.
    """
    folder = OwnedFolder(spark, get_shared_folder(spark), "steps")

    def write_and_reload(frame: DataFrame) -> DataFrame:
        path = OwnedFolder(spark, folder.path, "step").path
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield partial(_materialize_with_metrics, write_and_reload)
    finally:
        folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _materialize_with_metrics(
    store: Callable[[DataFrame], DataFrame], frame: DataFrame, **metrics: Column
) -> Measured:
    fields = list(_iter_leaf_fields(frame.schema))
    length_exprs = [
        f"coalesce(octet_length({name}), 0L)"
        for name, is_variable_length in fields
        if is_variable_length
    ]
    observation = Observation()
    materialized_df = store(
        frame.observe(
            observation,
            F.expr("count(1) AS _rows"),
            F.expr(f"coalesce(sum({' + '.join(length_exprs) or 0}), 0) AS _text_bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_rows")
    text_bytes = observed_metrics.pop("_text_bytes")
    fixed_bytes = row_count * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(fields))
    return Measured(
        materialized_df, row_count, fixed_bytes + text_bytes, observed_metrics
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, bool]]:
    """Yield each scalar field's quoted name and whether its type is variable-length."""
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{name}.")
        elif isinstance(field.dataType, ArrayType | MapType | VariantType):
            raise TypeError(
                f"cannot bound the size of {name}: {field.dataType.simpleString()}"
            )
        else:
            yield name, isinstance(field.dataType, StringType | BinaryType)
