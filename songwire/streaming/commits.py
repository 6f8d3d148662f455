"""Publish consumer progress as consumer group offset commits."""

import threading
import time
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from songwire import schemas
from songwire.operators.ranking import max_row_per_key
from songwire.sources.topics import Delivery
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.ledger import PartitionState

DEFAULT_GROUP = "lander"

# Maps each partition ID to (next offset, cumulative row count).
PartitionProgress = Mapping[int, tuple[int, int]]


class CommitLog(AppendFolder):
    """An ``offset_commits`` table that also tracks cumulative ``committed_rows`` per partition."""

    def __init__(self, spark: SparkSession, path: str, group: str = DEFAULT_GROUP):
        super().__init__(
            spark, path, f"{schemas.OFFSET_COMMITS}, committed_rows BIGINT"
        )
        self.group = group

    def commit(self, progress: PartitionProgress, batch: Batch) -> None:
        now_ns = time.time_ns()
        partitions = sorted(progress)
        commits = {
            "commit_id": range(now_ns, now_ns + len(partitions)),
            "group_name": [self.group] * len(partitions),
            "partition_id": partitions,
            "next_offset": [progress[partition][0] for partition in partitions],
            "committed_at": pa.array(
                [now_ns // 1000] * len(partitions), pa.timestamp("us", "UTC")
            ),
            "committed_rows": [progress[partition][1] for partition in partitions],
        }
        self.append(self.spark.createDataFrame(pa.table(commits)).coalesce(1), batch)


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an older offset is higher."""
    return max_row_per_key(
        commits_df, ["group_name", "partition_id"], ["committed_at", "commit_id"]
    )


class OffsetCommitter:
    """Commits offsets only after every output has written the corresponding records.

    The outputs consume the same records in the same order, but batch them independently. The
    slowest output determines the offset to commit, and any batch that advances it commits it.
    """

    def __init__(
        self, commit_log: CommitLog, states_by_output: Mapping[str, PartitionState]
    ):
        self._log = commit_log
        self._ledgers = states_by_output
        self._lock = threading.Lock()

    def stored(self, output: str, batch: Batch, delivery: Delivery) -> None:
        """Record that ``output`` has written ``batch``. Safe to call again after a restart."""
        with self._lock:
            before = self._ledgers[output].before(batch) or {}
            after = dict(before)
            for partition, offset_range in delivery.spans.items():
                next_offset, row_count = after.get(
                    partition, (offset_range.next_offset, 0)
                )
                after[partition] = (
                    max(next_offset, offset_range.next_offset),
                    row_count + offset_range.rows,
                )
            self._ledgers[output].record(batch, before, after)
            other_progress = [
                state.current() or {}
                for name, state in self._ledgers.items()
                if name != output
            ]
            if to_commit := dict(
                _min_common_progress(after, *other_progress).items()
                - _min_common_progress(before, *other_progress).items()
            ):
                self._log.commit(to_commit, batch)


def _min_common_progress(*progress_maps: PartitionProgress) -> PartitionProgress:
    return {
        partition: min(tuple(progress[partition]) for progress in progress_maps)
        for partition in set.intersection(*map(set, progress_maps))
    }
