"""Graceful shutdown of streaming jobs on termination signals."""

import signal
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.1


@contextmanager
def stopping_on_signals(
    spark: SparkSession, grace_seconds: float = 20
) -> Iterator[None]:
    """On SIGINT or SIGTERM within the block, stop the session's queries and then exit.

    A running batch gets ``grace_seconds`` to finish. An interrupted batch is replayed on restart.
    """
    received_signal, deadline = None, 0.0
    finished = threading.Event()

    # The handler interrupts the main thread's Spark call and must not make another, so a watcher
    # thread stops the queries.
    def handle_signal(signum: int, frame: object) -> None:
        nonlocal received_signal, deadline
        deadline = deadline or time.monotonic() + grace_seconds
        received_signal = signum

    def watch_for_shutdown() -> None:
        while not finished.wait(_POLL_SECONDS):
            if received_signal:
                _stop_queries(spark, busy_too=time.monotonic() > deadline)

    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, handle_signal)
            stack.callback(signal.signal, signum, previous_handler)
        stack.callback(finished.set)
        threading.Thread(target=watch_for_shutdown).start()
        yield
    if received_signal:
        raise SystemExit(128 + received_signal)


def _stop_queries(spark: SparkSession, busy_too: bool) -> None:
    for query in spark.streams.active:
        if busy_too or not query.status["isTriggerActive"]:
            query.stop()
