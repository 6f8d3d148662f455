"""Small state values that persist across restarts, such as per-partition offsets."""

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession

from songwire.storage import files
from songwire.storage.folders import Batch


class VersionedState:
    """A single-writer JSON value, updated atomically by writing each version to a new file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own: list[files.OwnedFolder] = []

    def read(self) -> Any:
        """Return the latest value, or None if nothing has been written."""
        versions = self._versions()
        return (
            json.loads(files.read_text(self._spark, versions[-1])) if versions else None
        )

    def write(self, value: Any) -> None:
        folder_names = (
            posixpath.basename(posixpath.dirname(path)) for path in self._versions()
        )
        next_version = 1 + max(
            (int(name.partition("-")[0]) for name in folder_names), default=0
        )
        folder = files.OwnedFolder(self._spark, self._path, f"{next_version:012d}")
        files.create_text(self._spark, f"{folder.path}/_unfinished", json.dumps(value))
        files.rename(
            self._spark, f"{folder.path}/_unfinished", f"{folder.path}/value.json"
        )
        self._own.append(folder)
        # Retain the previous version in case a reader has just listed it.
        if len(self._own) > 2:
            self._own.pop(0).remove()

    def _versions(self) -> list[str]:
        return files.glob_paths(self._spark, self._path, "*/value.json")


class PartitionState:
    """Per-partition state that advances once per batch, even if the batch is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedState(spark, path)

    def current(self) -> dict[int, Any] | None:
        return self.before(None)

    def before(self, batch: Batch | None) -> dict[int, Any] | None:
        """Return the state at the start of ``batch``, even if the batch is already recorded."""
        entry = self._ledger.read()
        if entry is None:
            return None
        return dict(
            entry["before" if batch and entry["batch"] == batch.name else "after"]
        )

    def last_batch_ms(self) -> int | None:
        return (self._ledger.read() or {}).get("time_ms")

    def record(
        self, batch: Batch, before: dict[int, Any], after: dict[int, Any]
    ) -> None:
        states = {"before": list(before.items()), "after": list(after.items())}
        self._ledger.write({"batch": batch.name, "time_ms": batch.time_ms, **states})
