"""Parquet tables with atomic updates, for clusters without a transactional table format.

Each change is committed as a new segment: a folder named after the version range it covers,
``v<first>-<last>-<token>``. A segment is live unless another one covers its range. Nothing is
overwritten, so a job can be stopped at any time and can read the table it is replacing.
A table supports one writer at a time and any number of readers.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from songwire import schemas
from songwire.storage.files import OwnedFolder
from songwire.storage.scratch import checkpoint_with_metrics
from songwire.storage.writing import (
    CommittedFolder,
    find_committed_folders,
    rebalance_by_partition,
    write_and_commit,
)


class _TableSegment(NamedTuple):
    first: int
    last: int
    folder: CommittedFolder


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own: dict[str, OwnedFolder] = {}

    def exists(self) -> bool:
        return bool(self._parts())

    def stored_rows(self) -> int:
        """Count the rows in live segments, including outdated rows, without opening any files."""
        return sum(segment.folder.rows for segment in self._live())

    def superseded(self) -> list[str]:
        """List superseded segment paths. Those from earlier runs are left to a retention policy."""
        live_segments = self._live()
        return [
            segment.folder.path
            for segment in self._parts()
            if segment not in live_segments
        ]

    def _parts(self) -> list[_TableSegment]:
        return [
            _TableSegment(*map(int, folder.name[1:].split("-")[:2]), folder)
            for folder in find_committed_folders(self.spark, self.path, "v*")
        ]

    def _live(self) -> list[_TableSegment]:
        """Return the segments that make up the current table, oldest first."""
        live_segments: list[_TableSegment] = []
        for segment in sorted(
            self._parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.last > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _scan(self, segments: Sequence[_TableSegment]) -> DataFrame:
        if not segments:
            return schemas.empty(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(segment.folder.path for segment in segments)
        )
        return df.select(*schemas.names(self.schema))

    def _write(
        self, rows: DataFrame, first_version: int, last_version: int
    ) -> _TableSegment:
        folder = OwnedFolder(
            self.spark, self.path, f"v{first_version:09d}-{last_version:09d}"
        )
        committed_folder = self._store(rows.select(*schemas.names(self.schema)), folder)
        self._own[committed_folder.name] = folder
        return _TableSegment(first_version, last_version, committed_folder)

    def _store(self, rows: DataFrame, folder: OwnedFolder) -> CommittedFolder:
        return write_and_commit(rows, folder)

    def _tidy(self, live_segments: Sequence[_TableSegment]) -> None:
        """Delete this run's superseded segments. Called before superseding more, not after, so
        readers of the previous version have time to finish."""
        for name in self._own.keys() - {
            segment.folder.name for segment in live_segments
        }:
            self._own.pop(name).remove()


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def replace(self, rows: DataFrame) -> int:
        """Replace the table's contents with ``rows`` and return the row count."""
        live_segments = self._live()
        self._tidy(live_segments)
        return self._write(rows, 0, _next_version(live_segments)).folder.rows

    def read(self) -> DataFrame:
        return self._scan(self._live())

    def _store(self, rows: DataFrame, folder: OwnedFolder) -> CommittedFolder:
        if self.partition_by:
            rows = rebalance_by_partition(rows, *self.partition_by)
        return write_and_commit(rows, folder, partition_by=self.partition_by)


class UpsertTable(_VersionedTable):
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    ``merge`` reduces rows that share the same non-null ``keys`` to the rows to keep. It must be
    commutative, associative and idempotent (e.g. latest record wins), so that replaying a batch
    has no effect. An upsert writes the merged batch, and reads merge the stored segments.
    Once ``fold_at`` similarly sized segments accumulate they are compacted into one, so the
    segment count grows logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        fold_at: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge = merge
        self.fold_at = fold_at

    def upsert(self, rows: DataFrame) -> int:
        """Merge ``rows`` into the table and return the number of keys written."""
        live_segments = self._live()
        version = _next_version(live_segments)
        segment = self._write(self.merge(rows), version, version)
        if segment.folder.rows:
            self._fold([*live_segments, segment])
        else:
            self._own.pop(segment.folder.name).remove()
        return segment.folder.rows

    def read(self) -> DataFrame:
        return self._merged(self._live()).select(*schemas.names(self.schema))

    def read_unmerged(self) -> DataFrame:
        """Read stored rows, including outdated ones. Allows predicate pushdown on any column."""
        return self._scan(self._live())

    def _merged(self, segments: Sequence[_TableSegment]) -> DataFrame:
        """Merge segments. When a large base has few updates, unchanged rows skip the shuffle."""
        if len(segments) < 2:
            return self._scan(segments)
        if segments[0].folder.rows > 2 * sum(
            segment.folder.rows for segment in segments[1:]
        ):
            base_df = self._scan(segments[:1])
            updates_df = self._scan(segments[1:])
            updated_keys = checkpoint_with_metrics(updates_df.select(*self.keys))
            if updated_keys.fits_broadcast:
                matched_df = base_df.join(updated_keys.hinted(), self.keys, "semi")
                unmatched_df = base_df.join(updated_keys.hinted(), self.keys, "anti")
                return unmatched_df.unionByName(
                    self.merge(matched_df.unionByName(updates_df))
                )
        return self.merge(self._scan(segments))

    def _fold(self, live_segments: Sequence[_TableSegment]) -> None:
        to_compact = [live_segments[-1]]
        for segment in reversed(live_segments[:-1]):
            if segment.folder.rows > 2 * sum(newer.folder.rows for newer in to_compact):
                break
            to_compact.insert(0, segment)
        if len(to_compact) >= self.fold_at:
            self._tidy(live_segments)
            self._write(
                self._merged(to_compact), to_compact[0].first, to_compact[-1].last
            )


def open_daily_table(spark: SparkSession, path: str, schema: str) -> SnapshotTable:
    """Open a table with ``day`` prepended to ``schema``, stored as a few large files per day."""
    return SnapshotTable(spark, path, f"day DATE, {schema}", partition_by=["day"])


def publish_snapshot(rows: DataFrame, path: str) -> SnapshotTable:
    """Replace the contents of the table at ``path`` with ``rows``."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema.toDDL())
    table.replace(rows)
    return table


def _next_version(live_segments: Sequence[_TableSegment]) -> int:
    return live_segments[-1].last + 1 if live_segments else 0
