"""Keyed tables maintained by streaming upserts.

Each table resolves key conflicts with a deterministic ordering, so the result is independent of
arrival order, batch boundaries and trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire import schemas
from songwire.functions.times import batch_time
from songwire.operators.messages import with_post_fields
from songwire.operators.posts import latest_versions, get_timestamped_posts
from songwire.operators.splits import repartition_if_few_splits
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import read_table, stream_table
from songwire.storage.folders import Batch
from songwire.storage.scratch import new_work_folder
from songwire.storage.tables import UpsertTable
from songwire.streaming.enrichers import Enricher, create_static_enricher
from songwire.streaming.runner import start_job


class PostTable(UpsertTable):
    """The latest version of each post by batch time. Edits replace it; redeliveries add no rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.LANDED_POSTS, ["tweet_id"], latest_versions
        )

    def load(self, landed: DataFrame) -> None:
        """Bootstrap the table from the landed rows if it does not exist yet."""
        if not self.exists():
            self.upsert(landed)

    def start(
        self,
        records: DataFrame,
        enricher: Enricher,
        settings: StreamSettings,
        filter_posts: Callable[[DataFrame], DataFrame] = lambda posts: posts,
    ) -> StreamingQuery:
        """Start a query that cleans ``records`` and upserts those that pass ``filter_posts``."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            return {
                "posts": self.upsert(
                    filter_posts(enricher.clean(batch_df, batch, keep=["batch_ms"]))
                )
            }

        # Don't use this job's trigger interval, or it would affect which version is kept.
        batch_ms = batch_time("arrived_at").alias("batch_ms")
        return start_job(
            "posts", records.select(batch_ms, "record_value"), write_batch, settings
        )


class UserProfiles(UpsertTable):
    """Each author's latest handle, follower count and location, with first and last post times."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_id STRING, user STRING, follower INT, location STRING, first_ms BIGINT, "
            "last_ms BIGINT"
        )
        super().__init__(spark, path, schema, ["user_id"], _merge_profiles)

    def load(self, landed: DataFrame) -> None:
        """Bootstrap the table from the landed rows if it does not exist yet."""
        if not self.exists():
            self.upsert(_extract_profiles(landed))

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            posts = with_post_fields(
                repartition_if_few_splits(batch_df), "record_value"
            )
            return {"profiles": self.upsert(_extract_profiles(posts))}

        return start_job(
            "profiles", records.select("record_value"), write_batch, settings
        )


def _extract_profiles(posts: DataFrame) -> DataFrame:
    posted_ms = F.col("posted_ms")
    return get_timestamped_posts(posts, "user_id").select(
        "user_id",
        "user",
        "follower",
        "location",
        posted_ms.alias("first_ms"),
        posted_ms.alias("last_ms"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_ms", "follower", "user", "location")).alias("latest")
    merged = profiles.groupBy("user_id").agg(
        F.min("first_ms").alias("first_ms"), latest
    )
    return merged.select("user_id", "first_ms", "latest.*")


def merge_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed posts with the stored topic's cleaned posts upserted by id."""
    work_dir = new_work_folder(spark, "posts")
    settings = build_backlog_settings(spark, work_dir)
    table = PostTable(spark, f"{work_dir}/posts")
    table.load(read_table(spark, data_dir, "landed_posts"))
    records = stream_table(spark, data_dir, "topic_records", settings)
    table.start(
        records, create_static_enricher(spark, data_dir), settings
    ).awaitTermination()
    return table.read()


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of each author in the landed posts and the stored topic."""
    work_dir = new_work_folder(spark, "profiles")
    settings = build_backlog_settings(spark, work_dir)
    table = UserProfiles(spark, f"{work_dir}/profiles")
    table.load(read_table(spark, data_dir, "landed_posts"))
    records = stream_table(spark, data_dir, "topic_records", settings)
    table.start(records, settings).awaitTermination()
    return table.read()
