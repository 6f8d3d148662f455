"""A log of small JSON entries, compacted periodically to avoid accumulating small files."""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from songwire import schemas
from songwire.storage import files


class Journal:
    """Writes each entry immediately and compacts every ``fold_every`` entries into one file.

    Multiple journals can share a path, since each compacts and deletes only its own files. The
    source files are retained until the following compaction, in case a reader has just listed
    them. An entry therefore exists in two files temporarily, so reads deduplicate equal entries.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 500):
        self._spark = spark
        self._path = path
        self._fold_every = fold_every
        self._lock = threading.Lock()
        self._entries: list[str] = []
        self._recent = [files.OwnedFolder(spark, path, "recent")]

    def add(self, json_lines: str) -> None:
        """Append an entry containing one JSON object per line."""
        with self._lock:
            self._publish(self._recent[-1].path, json_lines)
            self._entries.append(json_lines)
            if len(self._entries) >= self._fold_every:
                self._fold()

    def read(self, schema: str) -> DataFrame:
        """Read the distinct records from all writers."""
        if not files.exists(self._spark, self._path):
            return schemas.empty(self._spark, schema)
        return self._spark.read.json(
            self._path, schema, recursiveFileLookup=True
        ).distinct()

    def _fold(self) -> None:
        self._publish(self._path, "\n".join(self._entries))
        self._entries = []
        self._recent.append(files.OwnedFolder(self._spark, self._path, "recent"))
        if len(self._recent) > 2:
            self._recent.pop(0).remove()

    def _publish(self, folder: str, json_lines: str) -> None:
        """Write a file atomically, using a temporary underscore prefix that readers ignore."""
        file_name = f"{uuid.uuid4().hex}.json"
        files.create_text(self._spark, f"{folder}/_{file_name}", json_lines)
        files.rename(self._spark, f"{folder}/_{file_name}", f"{folder}/{file_name}")
