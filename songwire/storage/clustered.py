"""A clustered, keyed table with file skipping, so a batch reads only the files it needs."""

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.storage.files import OwnedFolder
from songwire.storage.tables import UpsertTable
from songwire.storage.writing import CommittedFolder, write_and_commit

HASH_CLUSTERS = 1 << 18


def hash_cluster(column: str) -> Column:
    """Hash a key with no useful sort order into one of ``HASH_CLUSTERS`` clusters."""
    return F.pmod(F.xxhash64(column), HASH_CLUSTERS)


def collect_clusters(df: DataFrame, cluster: Column) -> list[int]:
    """Collect a batch's distinct cluster IDs, a bounded set of hash or time buckets."""
    return (
        df.select(cluster.alias("cluster")).distinct().toArrow()["cluster"].to_pylist()
    )


class ClusteredTable(UpsertTable):
    """Sorts each folder by the integer ``cluster`` and splits it into files of ``file_rows`` rows.

    Each file's min/max cluster is computed once and cached, so reads can skip irrelevant files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        cluster: Column,
        file_rows: int = 250_000,
    ):
        super().__init__(spark, path, schema, keys, merge)
        self.cluster = cluster
        self.file_rows = file_rows
        self._spans: dict[str, list[tuple[str, int, int]]] = {}

    def read_clusters(self, cluster_ids: Collection[int]) -> DataFrame:
        """Like ``read_unmerged``, but read only files that may contain any of ``cluster_ids``."""
        sorted_ids = sorted(cluster_ids)
        folders = [segment.folder for segment in self._live()]
        paths = []
        self._spans = {
            folder.name: self._spans.get(folder.name) or self._file_spans(folder)
            for folder in folders
            if folder.rows > self.file_rows
        }
        for folder in folders:
            if sorted_ids and folder.name not in self._spans:
                paths.append(folder.path)
            for file_name, min_id, max_id in self._spans.get(folder.name, ()):
                if bisect_left(sorted_ids, min_id) < bisect_left(
                    sorted_ids, max_id + 1
                ):
                    paths.append(f"{folder.path}/{file_name}")
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _file_spans(self, folder: CommittedFolder) -> list[tuple[str, int, int]]:
        by_file = self.spark.read.parquet(folder.path).groupBy("_metadata.file_name")
        return by_file.agg(F.min(self.cluster), F.max(self.cluster)).collect()

    def _store(self, rows: DataFrame, folder: OwnedFolder) -> CommittedFolder:
        # Including the key hash lets a skewed cluster be split across partitions.
        partitioned_df = rows.repartitionByRange(self.cluster, F.hash(*self.keys))
        sorted_df = partitioned_df.sortWithinPartitions(self.cluster)
        return write_and_commit(sorted_df, folder, maxRecordsPerFile=self.file_rows)
