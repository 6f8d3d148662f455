"""Start, monitor and await streaming jobs."""

import logging
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.times import now_ms
from songwire.settings import StreamSettings
from songwire.sources.topics import Delivery
from songwire.storage.folders import Batch
from songwire.storage.ledger import VersionedState
from songwire.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

# No job drops late rows, so state is unbounded and must be stored on disk instead of the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Writes a micro-batch idempotently and returns a row count or Delivery for each output.
BatchWriter = Callable[[DataFrame, Batch], Mapping[str, int | Delivery]]


def start_job(
    job: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
    output: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and reports the outcome.

    A failed batch stops the query without being committed, so it is retried on restart. For a job
    with a single output, the failure is recorded against ``output``.
    """
    spark = stream.sparkSession
    checkpoint = settings.checkpoint_of(job)
    # Spark requires unique names for active queries, including two instances of the same job.
    query_name = f"{job}-{zlib.crc32(checkpoint.encode()):08x}"
    progress = ProgressLog(spark, settings.progress) if settings.progress else None
    batch_time_state = VersionedState(spark, f"{checkpoint}/batch-time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it is stable across restarts and moves.
        query_id = next(
            query.id for query in spark.streams.active if query.name == query_name
        )
        batch = Batch(
            query_id,
            _assign_batch_ms(batch_time_state, batch_id),
            settings.files_per_batch,
        )
        try:
            write_results = write_batch(batch_df, batch)
        except Exception as error:
            log.error("%s: batch %d was not delivered: %s", job, batch_id, error)
            if progress:
                progress.record_failure(job, batch_id, batch, output, error)
            raise
        deliveries = {
            target: Delivery(result) if isinstance(result, int) else result
            for target, result in write_results.items()
        }
        for target, delivery in deliveries.items():
            log.info(
                "%s: batch %d stored %d rows in %s",
                job,
                batch_id,
                delivery.rows,
                target,
            )
            if delivery.spans:
                log.info(
                    "%s: batch %d has the offsets %s",
                    job,
                    batch_id,
                    _format_offset_ranges(delivery),
                )
        if progress:
            progress.record_delivery(job, batch_id, batch, deliveries)

    writer = (
        stream.writeStream.queryName(query_name)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_ms} milliseconds")
    with _temporary_config_defaults(spark, _ROCKSDB_STATE_CONFIG):
        return writer.start(checkpointLocation=checkpoint)


class QueryGroup:
    """Concurrent streaming queries that are awaited and stopped as a unit.

    If one fails, the others are stopped. In drain mode they are allowed to finish first.
    """

    def __init__(
        self,
        settings: StreamSettings,
        start_fns: Iterable[Callable[[], StreamingQuery]],
    ):
        self._drain = settings.drain
        self.queries: list[StreamingQuery] = []
        with self._stopping_on_error():
            for start_fn in start_fns:
                self.queries.append(start_fn())

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether all queries terminated within ``timeout`` seconds, split among them."""
        timeout_per_query = (timeout or 1) / len(self.queries)
        with self._stopping_on_error():
            if self._drain and not timeout:
                with ExitStack() as stack:
                    for query in self.queries:
                        stack.callback(query.awaitTermination)
            while True:
                terminated = [
                    query.awaitTermination(timeout_per_query) for query in self.queries
                ]
                if timeout or all(terminated):
                    return all(terminated)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    @contextmanager
    def _stopping_on_error(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.stop()
            raise


def run_jobs(
    settings: StreamSettings, *start_fns: Callable[[], StreamingQuery | QueryGroup]
) -> None:
    """Run a pipeline of jobs, each of which may feed the next, and propagate any failure.

    In drain mode the jobs run sequentially. Otherwise they run concurrently until one terminates
    or the process is interrupted, and then all are stopped.
    """
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            stack.callback(queries[-1].stop)
            if settings.drain:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass


def _format_offset_ranges(delivery: Delivery) -> str:
    return ", ".join(
        f"{offset_range.first_offset}-{offset_range.next_offset - 1} of partition {partition}"
        for partition, offset_range in delivery.spans.items()
    )


def _assign_batch_ms(batch_time_state: VersionedState, batch_id: int) -> int:
    """Return the batch's first-attempt time, stable on replay and strictly increasing per batch."""
    last_batch = batch_time_state.read() or {"number": None, "time_ms": 0}
    if last_batch["number"] != batch_id:
        batch_time_state.write(
            last_batch := {
                "number": batch_id,
                "time_ms": max(now_ms(), last_batch["time_ms"] + 1),
            }
        )
    return last_batch["time_ms"]


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, config: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset options while a query starts. The query keeps its own copy."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
