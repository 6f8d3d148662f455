"""Streaming sessionization of posts by user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import MINUTE_MS, floor_div
from songwire.operators.lookup import join_lookup_table
from songwire.operators.posts import get_authored_posts
from songwire.operators.splits import repartition_if_few_splits
from songwire.settings import StreamSettings, build_backlog_settings, get_service_host
from songwire.sources.tables import stream_table
from songwire.storage.clustered import ClusteredTable, collect_clusters, hash_cluster
from songwire.storage.folders import Batch
from songwire.storage.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    new_work_folder,
)
from songwire.streaming.runner import start_job

SESSION_GAP_MS = 30 * MINUTE_MS

_POSTS_SCHEMA = "user_id STRING, posted_ms BIGINT, tweet_id STRING, url STRING"
_SESSION_KEYS = ("user_id", "start_ms")
_BUCKET_KEYS = ("user_id", "slot")
# Long sessions end more than this many time buckets after they start. They share one cluster.
_LONG_SESSION_THRESHOLD_BUCKETS = 3
_LONG_SESSION_SENTINEL = -2


class UserSessions:
    """A table of user sessions that arbitrarily late posts can still extend or merge.

    Spark's session windows require a watermark and would drop such posts, and per-user state would
    skew a high-volume account onto one task. Instead, posts are stored in a separate table, and
    each batch recomputes only the affected sessions.

    Event time is split into buckets (the ``slot`` column) as wide as the session gap. A user's
    posts in one bucket always share a session, so boundaries are computed from one span per bucket,
    regardless of its post count. The tables are clustered by bucket, and a batch reads only the
    buckets of affected sessions. A long session would require scanning every user's posts in all
    of its buckets, so its posts are also stored clustered by user.
    """

    def __init__(self, spark: SparkSession, path: str):
        def create_posts_table(name: str, cluster_expr: Column) -> ClusteredTable:
            table_path = f"{path}/{name}"
            keys = ["user_id", "posted_ms"]
            return ClusteredTable(
                spark, table_path, _POSTS_SCHEMA, keys, DataFrame.distinct, cluster_expr
            )

        self.activity = create_posts_table("activity", _time_bucket("posted_ms"))
        self.long_activity = create_posts_table(
            "long-activity", hash_cluster("user_id")
        )
        self.sessions = ClusteredTable(
            spark,
            f"{path}/sessions",
            "user_id STRING, start_ms BIGINT, end_ms BIGINT, posts BIGINT, links BIGINT, "
            "replaced BOOLEAN",
            _SESSION_KEYS,
            _get_latest_session_state,
            F.when(
                _is_long_session("start_ms", "end_ms"), _LONG_SESSION_SENTINEL
            ).otherwise(_time_bucket("end_ms")),
        )

    def start(
        self, records: DataFrame, settings: StreamSettings, host: str = DEFAULT_HOST
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            return {
                "sessions": self._update(
                    get_authored_posts(repartition_if_few_splits(batch_df), host)
                )
            }

        return start_job(
            "sessions", records.select("record_value"), write_batch, settings
        )

    def read(self) -> DataFrame:
        return self.sessions.read().filter(~F.col("replaced")).drop("replaced")

    def _update(self, posts: DataFrame) -> int:
        new_posts = checkpoint_with_metrics(posts)
        if not new_posts.rows:
            return 0
        spans = checkpointed(
            _find_affected_spans(
                _build_bucket_spans(new_posts.frame).unionByName(
                    self._stored_spans_near(new_posts.frame)
                )
            )
        )
        is_current = F.col("start_ms") == F.col("session_start")
        is_long = _is_long_session("session_start", "session_end").alias("is_long")
        bucket = _explode_time_buckets("session_start", "session_end")
        session_lookup = checkpoint_with_metrics(
            spans.filter(is_current).select(*_SESSION_KEYS, is_long, bucket),
            long=F.count_if("is_long"),
        )
        candidate_posts = self._posts_around(spans.filter("is_stored"), new_posts.frame)
        session_posts = join_lookup_table(
            candidate_posts.withColumn("slot", _time_bucket("posted_ms")),
            session_lookup,
            _BUCKET_KEYS,
            "inner",
        )
        current_sessions = checkpointed(_aggregate_sessions(session_posts))
        # Write sessions last, so a stored session's posts are available wherever the job stops.
        if session_lookup.metrics["long"]:
            self.long_activity.upsert(
                session_posts.filter("is_long AND NOT by_user").select(posts.columns)
            )
        self.activity.upsert(new_posts.frame)
        replaced_sessions = spans.filter(~is_current & F.col("is_stored")).select(
            *_SESSION_KEYS, "end_ms", F.lit(True).alias("replaced")
        )
        return self.sessions.upsert(
            current_sessions.unionByName(replaced_sessions, allowMissingColumns=True)
        )

    def _stored_spans_near(self, new_posts: DataFrame) -> DataFrame:
        """Return stored session spans that the new posts could affect. Stale versions are included
        to avoid merging the table, which is safe because each lies within a current session.
        """
        buckets = (
            collect_clusters(new_posts, _time_bucket("posted_ms"))
            if self.sessions.exists()
            else []
        )
        end_buckets = {
            bucket + offset
            for bucket in buckets
            for offset in range(-1, _LONG_SESSION_THRESHOLD_BUCKETS + 2)
        }
        nearby_sessions = self.sessions.read_clusters(
            {_LONG_SESSION_SENTINEL, *end_buckets}
        )
        candidate_sessions = nearby_sessions.join(
            new_posts.select("user_id").distinct(), "user_id", "semi"
        )
        return candidate_sessions.select(
            *_SESSION_KEYS, "end_ms", F.lit(True).alias("is_stored")
        )

    def _posts_around(self, stored_spans: DataFrame, new_posts: DataFrame) -> DataFrame:
        """Return ``new_posts`` plus all posts in the clusters that cover ``stored_spans``."""
        buckets = []
        user_clusters = []
        is_long = _is_long_session("start_ms", "end_ms")
        if self.sessions.exists():
            buckets = collect_clusters(
                stored_spans.filter(~is_long),
                _explode_time_buckets("start_ms", "end_ms"),
            )
        if self.long_activity.exists():
            user_clusters = collect_clusters(
                stored_spans.filter(is_long), hash_cluster("user_id")
            )
        posts_by_bucket = new_posts.unionByName(self.activity.read_clusters(buckets))
        posts_by_user = self.long_activity.read_clusters(user_clusters).withColumn(
            "by_user", F.lit(True)
        )
        return posts_by_bucket.withColumn("by_user", F.lit(False)).unionByName(
            posts_by_user
        )


def _aggregate_sessions(posts: DataFrame) -> DataFrame:
    return posts.groupBy(*_SESSION_KEYS).agg(
        F.max("posted_ms").alias("end_ms"),
        F.count_distinct("tweet_id").alias("posts"),
        F.count_distinct("url").alias("links"),
        F.lit(False).alias("replaced"),
    )


def _get_latest_session_state(sessions: DataFrame) -> DataFrame:
    """Return each session's latest state. Sessions only grow and ``replaced`` never resets."""
    monotonic_columns = ("end_ms", "posts", "links", "replaced")
    return sessions.groupBy(*_SESSION_KEYS).agg(
        *(F.max(name).alias(name) for name in monotonic_columns)
    )


def _time_bucket(time_ms_col: str) -> Column:
    return floor_div(F.col(time_ms_col), SESSION_GAP_MS)


def _explode_time_buckets(start_ms_col: str, end_ms_col: str) -> Column:
    return F.explode(
        F.sequence(_time_bucket(start_ms_col), _time_bucket(end_ms_col))
    ).alias("slot")


def _is_long_session(start_ms_col: str, end_ms_col: str) -> Column:
    return (
        _time_bucket(end_ms_col) - _time_bucket(start_ms_col)
        > _LONG_SESSION_THRESHOLD_BUCKETS
    )


def _build_bucket_spans(posts: DataFrame) -> DataFrame:
    spans = posts.groupBy("user_id", _time_bucket("posted_ms")).agg(
        F.min("posted_ms").alias("start_ms"), F.max("posted_ms").alias("end_ms")
    )
    return spans.select(*_SESSION_KEYS, "end_ms", F.lit(False).alias("is_stored"))


def _find_affected_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into sessions and return one row per span start in sessions with a new span.

    If a stored session has that start, ``end_ms`` is its currently stored end.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        prev_max_end.isNull() | (F.col("start_ms") - prev_max_end > SESSION_GAP_MS),
        F.col("start_ms"),
    )
    session_window = Window.partitionBy("user_id", "session_start")
    return (
        spans.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn("session_end", F.max("end_ms").over(session_window))
        .withColumn("is_untouched", F.every("is_stored").over(session_window))
        .filter(~F.col("is_untouched"))
        .groupBy(*_SESSION_KEYS, "session_start", "session_end")
        .agg(F.max(F.when(F.col("is_stored"), F.col("end_ms"))).alias("end_ms"))
        .withColumn("is_stored", F.col("end_ms").isNotNull())
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user sessions in the stored topic, including those still open."""
    work_dir = new_work_folder(spark, "sessions")
    settings = build_backlog_settings(spark, work_dir)
    job = UserSessions(spark, work_dir)
    records = stream_table(spark, data_dir, "topic_records", settings)
    job.start(records, settings, get_service_host(spark)).awaitTermination()
    return job.read()
