"""Streaming hourly share counts per artist, including the number of late-arriving posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.times import MINUTE_MS, hour_of_ms
from songwire.operators.posts import get_timestamped_posts
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import stream_append_folder, stream_table
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import new_work_folder
from songwire.storage.tables import UpsertTable
from songwire.streaming.enrichers import Enricher, create_static_enricher
from songwire.streaming.runner import run_jobs, start_job

LATE_AFTER_MS = 10 * MINUTE_MS

_GROUP_KEYS = ("hour_start", "artist")


class ArtistHours:
    """Runs two queries: one enriches the topic into a narrow stream of shares, one counts them.

    They are separate because stateful queries cannot use adaptive joins, which the page join
    needs. A post counts as late unless a copy of it arrives on time, so the job tracks posts seen
    and posts seen on time. Both counts increase monotonically; their difference is the late count.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "hour_start TIMESTAMP, artist STRING"
        self.shares = AppendFolder(
            spark, f"{path}/shares", f"{key_schema}, tweet_id STRING, mark STRING"
        )
        self.counts = UpsertTable(
            spark,
            f"{path}/counts",
            f"{key_schema}, seen BIGINT, on_time BIGINT",
            _GROUP_KEYS,
            lambda df: df.groupBy(*_GROUP_KEYS).agg(
                F.max("seen").alias("seen"), F.max("on_time").alias("on_time")
            ),
        )

    def run(
        self, records_df: DataFrame, enricher: Enricher, settings: StreamSettings
    ) -> None:
        """Run both queries until they are stopped or the backlog is processed."""
        run_jobs(
            settings,
            lambda: self.start_enriching(records_df, enricher, settings),
            lambda: self.start_counting(settings),
        )

    def start_enriching(
        self, records_df: DataFrame, enricher: Enricher, settings: StreamSettings
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            labeled_df = _label_share_timeliness(
                enricher.clean(batch_df, batch, keep=["arrived_at"])
            )
            return {"shares": self.shares.append(labeled_df, batch)}

        messages_df = records_df.select("arrived_at", "record_value")
        return start_job("artist-shares", messages_df, write_batch, settings)

    def start_counting(self, settings: StreamSettings) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            return {"hours": self.counts.upsert(batch_df)}

        updated_counts_df = (
            stream_append_folder(self.shares, settings)
            .dropDuplicates()
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(
                    F.count_if(F.col("mark") == label).alias(label)
                    for label in ("seen", "on_time")
                )
            )
        )
        return start_job(
            "artist-hours",
            updated_counts_df,
            write_batch,
            settings,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        counts_df = self.counts.read()
        return counts_df.selectExpr(
            *_GROUP_KEYS, "seen AS posts", "seen - on_time AS late_posts"
        )


def _label_share_timeliness(posts_df: DataFrame) -> DataFrame:
    """Return a 'seen' row per share, plus an 'on_time' row if it arrived on time. Duplicates are
    dropped here so they are not all shuffled to a single stateful task."""
    is_late = F.col("arrived_at") > F.timestamp_millis(
        F.col("posted_ms") + LATE_AFTER_MS
    )
    labels = F.when(is_late, F.lit(["seen"])).otherwise(F.lit(["seen", "on_time"]))
    shares_df = get_timestamped_posts(posts_df, "tweet_id").filter(
        F.col("artist") != ""
    )
    hour_start = hour_of_ms(F.col("posted_ms")).alias("hour_start")
    return shares_df.select(
        hour_start, "artist", "tweet_id", F.explode(labels).alias("mark")
    ).distinct()


def stream_artist_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late posts per artist and posting hour in the stored topic."""
    work_dir = new_work_folder(spark, "artist-hours")
    settings = build_backlog_settings(spark, work_dir)
    job = ArtistHours(spark, work_dir)
    records_df = stream_table(spark, data_dir, "topic_records", settings)
    job.run(records_df, create_static_enricher(spark, data_dir), settings)
    return job.read()
