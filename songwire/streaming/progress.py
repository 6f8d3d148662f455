"""Persist per-batch progress metrics for monitoring the streaming jobs."""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from songwire.functions.times import now_ms
from songwire.sources.topics import Delivery
from songwire.storage.folders import Batch
from songwire.storage.journal import Journal

_DELIVERIES_SCHEMA = (
    "job STRING, id STRING, batchId BIGINT, batch_ms BIGINT, attempt_ms BIGINT, output STRING, "
    "stored_rows BIGINT, error STRING, first_offsets STRING, next_offsets STRING, "
    "arrival_seconds DOUBLE"
)
# The fields of Spark's progress event that the report uses.
_EVENTS_SCHEMA = (
    "id STRING, batchId BIGINT, timestamp TIMESTAMP, numInputRows BIGINT, "
    "inputRowsPerSecond DOUBLE, processedRowsPerSecond DOUBLE, "
    "durationMs STRUCT<triggerExecution: BIGINT>, "
    "sources ARRAY<STRUCT<startOffset: STRING, endOffset: STRING>>"
)
_LAST_EVENT_TIMEOUT_SECONDS = 60


class ProgressLog:
    """A JSON Lines log of job-reported deliveries and Spark progress events."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._deliveries = Journal(spark, f"{path}/deliveries")
        self._events = Journal(spark, f"{path}/events")

    def record_delivery(
        self, job: str, batch_id: int, batch: Batch, deliveries: Mapping[str, Delivery]
    ) -> None:
        self._add_attempt(
            job,
            batch_id,
            batch,
            [_summarize_delivery(*item) for item in deliveries.items()],
        )

    def record_failure(
        self,
        job: str,
        batch_id: int,
        batch: Batch,
        output: str | None,
        error: Exception,
    ) -> None:
        outcome = {
            "output": output,
            "stored_rows": 0,
            "error": f"{type(error).__name__}: {error}",
        }
        self._add_attempt(job, batch_id, batch, [outcome])

    def record_event(self, progress_json: str) -> None:
        self._events.add(progress_json)

    @contextmanager
    def listening(self) -> Iterator["ProgressLog"]:
        """Record Spark progress events for queries that start and end within the ``with`` block."""
        listener = _ProgressRecorder(self)
        self.spark.streams.addListener(listener)
        try:
            yield self
        finally:
            all_events_received = listener.await_last_events()
            self.spark.streams.removeListener(listener)
        if not all_events_received:
            raise TimeoutError(f"the last progress events did not reach {self.path}")

    def report(self) -> DataFrame:
        """Return one row per batch attempt and output. Failed attempts report only their error.

        For the producer and the consumer, the positions are the batch's start (inclusive) and end
        (exclusive) offsets per topic partition. For other jobs they are Spark's source offsets.
        The input rate is the rate at which records arrived in the topic. It falls back to the rate
        since the previous batch, or null if there was no previous batch.
        """
        deliveries = self._deliveries.read(_DELIVERIES_SCHEMA)
        events = self._events.read(_EVENTS_SCHEMA)
        join_conditions = [
            deliveries["id"] == events["id"],
            deliveries["batchId"] == events["batchId"],
            deliveries["error"].isNull(),
            (deliveries["attempt_ms"] - F.unix_millis("timestamp")).between(
                0, F.col("durationMs.triggerExecution")
            ),
        ]
        return deliveries.join(events, join_conditions, "left").select(
            "job",
            deliveries["batchId"].alias("batch_id"),
            F.timestamp_millis("batch_ms").alias("batch_time"),
            "output",
            F.col("numInputRows").alias("input_rows"),
            "stored_rows",
            F.coalesce(
                F.try_divide("stored_rows", "arrival_seconds"),
                F.nullifzero("inputRowsPerSecond"),
            ).alias("input_rows_per_second"),
            F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
            F.col("durationMs.triggerExecution").alias("duration_ms"),
            _position("first_offsets", "sources.startOffset").alias("start_position"),
            _position("next_offsets", "sources.endOffset").alias("end_position"),
            "error",
        )

    def _add_attempt(
        self, job: str, batch_id: int, batch: Batch, outcomes: list[dict]
    ) -> None:
        attempt = {
            "job": job,
            "id": batch.writer,
            "batchId": batch_id,
            "batch_ms": batch.time_ms,
            "attempt_ms": now_ms(),
        }
        self._deliveries.add(
            "\n".join(json.dumps(attempt | outcome) for outcome in outcomes)
        )


def _position(topic_offsets_col: str, source_offsets_col: str) -> Column:
    return F.coalesce(topic_offsets_col, F.array_join(source_offsets_col, " ", "start"))


def _summarize_delivery(output: str, delivery: Delivery) -> dict:
    def serialize_offsets(field: str) -> str | None:
        offsets = {
            partition: getattr(span, field)
            for partition, span in delivery.spans.items()
        }
        return json.dumps(offsets) if offsets else None

    return {
        "output": output,
        "stored_rows": delivery.rows,
        "first_offsets": serialize_offsets("first_offset"),
        "next_offsets": serialize_offsets("next_offset"),
        "arrival_seconds": delivery.arrival_seconds,
    }


class _ProgressRecorder(StreamingQueryListener):
    def __init__(self, log: ProgressLog):
        self._log = log
        self._running: set[uuid.UUID] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        with self._changed:
            self._running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        self._log.record_event(event.progress.json)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def await_last_events(self) -> bool:
        """Wait for every query's termination event, returning False on timeout.

        Events arrive in order on another thread, and termination is always a query's last event.
        """
        with self._changed:
            return self._changed.wait_for(
                lambda: not self._running, _LAST_EVENT_TIMEOUT_SECONDS
            )
