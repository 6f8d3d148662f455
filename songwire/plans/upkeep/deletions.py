"""Apply the feed's delete notices to the landed table and the raw archive."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.documents import string_at, with_json_fields
from songwire.functions.times import day_of, day_of_ms
from songwire.operators.lookup import join_lookup_table
from songwire.operators.posts import filter_not_null
from songwire.sources.tables import read_table, table_path
from songwire.storage.scratch import Measured, checkpoint_with_metrics, new_work_folder
from songwire.storage.tables import SnapshotTable, UpsertTable, open_daily_table

# A notice contains the JSON key "delete", either literally or with letters escaped as \u00XX.
# Messages without any of these markers can skip parsing.
_DELETE_NOTICE_MARKERS = ('"delete"', r"\u006", r"\u0074")


class DeletionError(RuntimeError):
    """Raised when a store still contains deleted posts after being rewritten."""


class ErasedStores(NamedTuple):
    landed: SnapshotTable
    archive: SnapshotTable


@dataclass(frozen=True)
class _Store:
    name: str
    rows: DataFrame
    target: SnapshotTable
    day: Column
    with_id: Callable[[DataFrame], DataFrame] = lambda df: df


def deleted_ids(*sources: DataFrame) -> DataFrame:
    """Extract distinct tweet IDs from the delete notices in topic records or archived messages."""
    message_dfs = (
        df.withColumnRenamed("record_value", "tweet").select("tweet") for df in sources
    )
    messages = reduce(DataFrame.union, message_dfs)
    has_delete_marker = F.greatest(
        *map(F.col("tweet").contains, _DELETE_NOTICE_MARKERS)
    )
    notices = _with_tweet_id(
        messages.filter(has_delete_marker), "$.delete.status.id_str"
    )
    return filter_not_null(notices, "tweet_id").select("tweet_id").distinct()


@dataclass(frozen=True)
class PostEraser:
    """Removes posts with the given ``ids`` from a DataFrame.

    Attributes:
        compacted: Whether the input is already deduplicated, so the extra pass to detect skewed
            join keys can be skipped. This affects only skew in a large join, never its result.
    """

    ids: Measured
    compacted: bool = False

    def posts(self, df: DataFrame) -> DataFrame:
        if not self.ids.rows:
            return df
        return self._lookup(df, "anti").select(*df.columns)

    def messages(self, archive: DataFrame) -> DataFrame:
        return (
            self.posts(_with_tweet_id(archive)).drop("tweet_id")
            if self.ids.rows
            else archive
        )

    def verify(self, df: DataFrame, location: str) -> None:
        if remaining_count := self._lookup(df.select("tweet_id"), "semi").count():
            raise DeletionError(f"{remaining_count} deleted posts remain in {location}")

    def _lookup(self, df: DataFrame, how: str) -> DataFrame:
        skew_sample = df.limit(0) if self.compacted else None
        return join_lookup_table(df, self.ids, ["tweet_id"], how, skew_sample)


class DeletedIds(UpsertTable):
    """Tombstone table of every ID seen in a delete notice. Jobs that rebuild posts from older
    stores exclude these IDs, so a post stays deleted even after its notice has expired.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "tweet_id STRING", ["tweet_id"], DataFrame.distinct
        )

    def note(self, *sources: DataFrame) -> None:
        self.upsert(
            deleted_ids(*sources).join(self.read_unmerged(), "tweet_id", "anti")
        )

    def eraser(self, compacted: bool = False) -> PostEraser:
        return PostEraser(checkpoint_with_metrics(self.read()), compacted)


def erased_stores(spark: SparkSession, path: str) -> ErasedStores:
    """Open the landed table and the archive that ``erase_deleted`` writes under ``path``."""

    def open_table(name: str) -> SnapshotTable:
        return open_daily_table(spark, table_path(path, name), schemas.TABLES[name])

    return ErasedStores(open_table("landed_posts"), open_table("archived_messages"))


def erase_deleted(
    records: DataFrame,
    landed: DataFrame,
    archive: DataFrame,
    known: DeletedIds,
    path: str,
) -> DataFrame:
    """Rewrite both stores without deleted posts, verify them, and return counts per store and day.

    IDs from delete notices are upserted into ``known``, and every post in that table is removed.
    Notices and reposts of deleted posts are kept. The inputs and earlier snapshots under ``path``
    still contain the posts, so erasure is complete only once a retention policy expires them.
    """
    known.note(records, archive)
    eraser = known.eraser()
    landed_target, archive_target = erased_stores(landed.sparkSession, path)
    landed_store = _Store("landed", landed, landed_target, day_of_ms(F.col("batch_ms")))
    archive_store = _Store(
        "archive", archive, archive_target, day_of("written_at"), _with_tweet_id
    )
    return _erase_from_store(landed_store, eraser).unionByName(
        _erase_from_store(archive_store, eraser)
    )


def _erase_from_store(store: _Store, eraser: PostEraser) -> DataFrame:
    before = store.rows.withColumn("day", store.day)
    store.target.replace(eraser.posts(store.with_id(before)))
    after = store.target.read()
    eraser.verify(store.with_id(after), store.target.path)

    is_after = F.col("is_left")
    combined = before.selectExpr("day", "false AS is_left").union(
        after.selectExpr("day", "true")
    )
    counts = combined.groupBy("day").agg(
        (F.count_if(~is_after) - F.count_if(is_after)).alias("rows_removed"),
        F.count_if(is_after).alias("rows_left"),
    )
    return counts.select(F.lit(store.name).alias("store"), "*")


def _with_tweet_id(messages: DataFrame, path: str = "$.id_str") -> DataFrame:
    return with_json_fields(messages, "tweet", {"tweet_id": string_at(path)})


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete notices and return the removed and remaining row counts per store and day."""
    work_dir = new_work_folder(spark, "deletions")
    return erase_deleted(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "landed_posts"),
        read_table(spark, data_dir, "archived_messages"),
        DeletedIds(spark, f"{work_dir}/deleted-ids"),
        work_dir,
    )
