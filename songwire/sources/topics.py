"""Kafka and file-backed implementations of the topic between producer and consumer.

Both accept ``(key, value)`` rows and return ``schemas.TOPIC_RECORDS`` rows. A job's first run
begins at a ``StartPosition``; later runs resume from the job's checkpoint. Streams opened with the
same job name share a start position, regardless of when each first runs.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.settings import StreamSettings
from songwire.sources.tables import stream_append_folder, table_path
from songwire.storage.folders import (
    AppendFolder,
    Batch,
    file_batch_time,
    build_glob_since_batch,
)
from songwire.storage.ledger import VersionedState, PartitionState
from songwire.storage.scratch import checkpointed, new_work_folder
from songwire.storage.writing import write_and_count, repartition_for_write

POSITIONS_SCHEMA = "partition_id BIGINT, next_offset BIGINT"
FOLDER_PARTITIONS = 8

# A POSITIONS_SCHEMA DataFrame sets explicit offsets; unlisted partitions start at "latest".
StartPosition = Literal["earliest", "latest"] | DataFrame


class OffsetRange(NamedTuple):
    """A batch's offset range in one partition.

    ``rows`` can differ from the size of the range because of duplicates and gaps.
    """

    first_offset: int
    next_offset: int
    rows: int


@dataclass(frozen=True)
class Delivery:
    """Batch metrics: rows written, offset ranges per partition and the span of arrival times."""

    rows: int
    spans: Mapping[int, OffsetRange] = field(default_factory=dict)
    arrival_seconds: float | None = None

    @classmethod
    def of(cls, records: DataFrame, rows: int) -> "Delivery":
        offset = F.col("record_offset")
        arrival_time = F.unix_micros("arrived_at") / 1e6
        aggregations = (
            F.min(offset),
            F.max(offset) + 1,
            F.count("*"),
            F.min(arrival_time),
            F.max(arrival_time),
        )
        partition_stats = sorted(
            records.groupBy("partition_id").agg(*aggregations).collect()
        )
        timestamps = [timestamp for row in partition_stats for timestamp in row[4:]]
        offset_ranges = {
            row.partition_id: OffsetRange(*row[1:4]) for row in partition_stats
        }
        return cls(
            rows,
            offset_ranges,
            max(timestamps) - min(timestamps) if timestamps else None,
        )


class FolderTopic:
    """A topic backed by Parquet files, for tests, backfills and deployments without a broker.

    Supports one producer at a time and any number of consumers.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = FOLDER_PARTITIONS
    ):
        self.spark = spark
        self.path = path
        self.partitions = partitions
        self._folder = AppendFolder(spark, path, schemas.TOPIC_RECORDS)
        self._ends = PartitionState(spark, f"{path}/_ends")

    def send(self, records: DataFrame, batch: Batch) -> Delivery:
        """Append a batch exactly once, preserving any columns besides ``key`` and ``value``.

        Records are assigned to partitions round-robin, continuing from each partition's end offset.
        A replayed batch reuses its original starting offsets, so it leaves no gaps.
        """
        end_offsets = self._ends.before(batch)
        if end_offsets is None:
            end_offsets = self._scanned_ends()
        total_sent = sum(end_offsets.values())
        partition_order = [
            (total_sent + slot) % self.partitions for slot in range(self.partitions)
        ]
        start_offsets = [end_offsets.get(partition, 0) for partition in partition_order]
        numbered = _with_record_numbers(records, batch.files)
        slot = F.col("_number") % self.partitions
        offset_delta = F.expr(f"_number DIV {self.partitions}")
        topic_records = numbered.select(
            (_array_literal(start_offsets)[slot] + offset_delta).alias("record_offset"),
            _array_literal(partition_order)[slot].alias("partition_id"),
            F.timestamp_millis(F.lit(batch.time_ms)).alias("arrived_at"),
            *records.columns,
        ).withColumnsRenamed({"key": "record_key", "value": "record_value"})
        row_count = self._folder.append(topic_records, replace(batch, files=None))
        partition_counts = [
            len(range(slot, row_count, self.partitions))
            for slot in range(self.partitions)
        ]
        offset_ranges = {
            partition: OffsetRange(start_offset, start_offset + count, count)
            for partition, start_offset, count in sorted(
                zip(partition_order, start_offsets, partition_counts)
            )
            if count
        }
        new_end_offsets = {
            partition: offset_range.next_offset
            for partition, offset_range in offset_ranges.items()
        }
        self._ends.record(batch, end_offsets, end_offsets | new_end_offsets)
        return Delivery(row_count, offset_ranges)

    def sent(self, batch: Batch, schema: str) -> DataFrame:
        """Read the records appended by ``batch``, projected to ``schema``."""
        return self._folder.read_batch(batch, schema)

    def read(self) -> DataFrame:
        return self._folder.read()

    def stream(
        self, job_name: str, settings: StreamSettings, start: StartPosition = "latest"
    ) -> DataFrame:
        """Stream records from the job's start position.

        Earlier producer batches are excluded by a file name glob. Files from other writers are
        still listed, but their statistics let the reader skip older records.
        """
        saved_start = _get_or_create_start_position(
            self.spark, settings.checkpoint_of(job_name), lambda: self._resolve(start)
        )
        offsets = dict(saved_start["offsets"])
        from_ms = saved_start["from_ms"]
        records = stream_append_folder(
            self._folder, settings, build_glob_since_batch(from_ms) if from_ms else "*"
        )
        return records.filter(_is_unread(offsets))

    def _resolve(self, start: StartPosition) -> dict:
        """Resolve ``start`` to per-partition offsets and the time of the first batch to read."""
        if _get_start_mode(start) == "earliest":
            return {"offsets": [], "from_ms": None}
        last_batch_ms = self._ends.last_batch_ms()
        offsets = self._scanned_ends()
        if _get_start_mode(start) is None:
            offsets.update(start.select("partition_id", "next_offset").collect())
        from_ms = None
        if last_batch_ms is not None:
            first_unread_ms = F.least(
                F.min(file_batch_time()), F.lit(last_batch_ms + 1)
            )
            from_ms = (
                self.read().filter(_is_unread(offsets)).agg(first_unread_ms).first()[0]
            )
        return {"offsets": list(offsets.items()), "from_ms": from_ms}

    def _scanned_ends(self) -> dict[int, int]:
        records = self.read()
        if not records.inputFiles():
            return {}
        return dict(
            records.groupBy("partition_id").agg(F.max("record_offset") + 1).collect()
        )


def _with_record_numbers(records: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition ``records`` for writing and add ``_number``, a global zero-based row index."""
    df = repartition_for_write(records, num_files).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    if (num_files or records.rdd.getNumPartitions()) <= 1:
        return df
    df = checkpointed(df)
    partition_index = F.shiftright("_number", 33)
    row_in_partition = F.col("_number") % (1 << 33)
    partition_sizes = dict(df.groupBy(partition_index).count().collect())
    start_indices = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return df.withColumn(
        "_number",
        _array_literal(list(start_indices))[partition_index] + row_in_partition,
    )


def _array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _is_unread(offsets: Mapping[int, int]) -> Column:
    if not offsets:
        return F.lit(True)
    partition = F.col("partition_id")
    offset = F.col("record_offset")
    start_offsets = F.map_from_arrays(
        _array_literal(list(offsets)), _array_literal(list(offsets.values()))
    )
    # The minimum offset check is logically redundant, but it can be pushed down to the file scan.
    at_or_after_start = (offset >= min(offsets.values())) & (
        offset >= start_offsets[partition]
    )
    return ~partition.isin(list(offsets)) | at_or_after_start


def _get_or_create_start_position(
    spark: SparkSession, checkpoint_dir: str, resolve: Callable[[], Any]
) -> Any:
    """Return the saved start position, resolving and persisting it on first use.

    Resolving "latest" again on every restart would skip unread records.
    """
    state = VersionedState(spark, f"{checkpoint_dir}/start")
    if (start := state.read()) is None:
        state.write(start := resolve())
    return start


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Attributes:
        servers: Comma-separated ``host:port`` list of bootstrap servers.
        partitions: The topic's partition count; required only to start from explicit offsets.
        options: Additional connector options, such as ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, records: DataFrame, batch: Batch) -> Delivery:
        """Send a batch at least once. Replays are resent, and the connector reports no offsets."""
        row_count = write_and_count(
            records.select("key", "value"),
            lambda writer: writer.save(
                format="kafka", mode="append", topic=self.name, **self._connection()
            ),
        )
        return Delivery(row_count)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self._connection()
        )
        return from_kafka(reader.load())

    def stream(
        self, job_name: str, settings: StreamSettings, start: StartPosition = "latest"
    ) -> DataFrame:
        options = self.stream_options(job_name, settings, start)
        if _get_start_mode(start):
            checkpoint_dir = settings.checkpoint_of(job_name)
            options["startingOffsets"] = _get_or_create_start_position(
                self.spark, checkpoint_dir, lambda: self._now(options)
            )
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def stream_options(
        self, job_name: str, settings: StreamSettings, start: StartPosition
    ) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "groupIdPrefix": f"songwire-{job_name}",
            "startingOffsets": _get_start_mode(start) or self._offsets_json(start),
            "maxOffsetsPerTrigger": str(settings.max_records_per_batch),
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }

    def _now(self, options: Mapping[str, str]) -> str:
        """Resolve "latest" to the current end offsets by running a query with a no-op sink."""
        if options["startingOffsets"] != "latest":
            return options["startingOffsets"]
        writer = self.spark.readStream.load(format="kafka", **options).writeStream
        probe_query = writer.trigger(availableNow=True).start(
            format="noop", checkpointLocation=new_work_folder(self.spark, "probe")
        )
        probe_query.awaitTermination()
        return json.dumps(
            json.loads(probe_query.lastProgress.json)["sources"][0]["endOffset"]
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _offsets_json(self, positions: DataFrame) -> str:
        """Build the ``startingOffsets`` JSON, which must list every partition (-1 for "latest")."""
        if self.partitions < 1:
            raise ValueError(
                "starting from positions needs the topic's number of partitions"
            )
        valid_positions = positions.filter(
            F.col("partition_id").between(0, self.partitions - 1)
        )
        offsets = dict.fromkeys(range(self.partitions), -1)
        offsets.update(valid_positions.select("partition_id", "next_offset").collect())
        return json.dumps({self.name: offsets})


Topic = FolderTopic | KafkaTopic


def open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``topic_records`` table in ``data_dir`` as a source topic."""
    return FolderTopic(spark, table_path(data_dir, "topic_records"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``schemas.TOPIC_RECORDS``."""
    return records.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def _get_start_mode(start: StartPosition) -> str | None:
    """Validate ``start`` and return "earliest", "latest", or None for explicit offsets."""
    if isinstance(start, DataFrame):
        return None
    if start not in ("earliest", "latest"):
        raise ValueError(
            f"a topic is read from 'earliest', 'latest' or positions, not {start!r}"
        )
    return start
