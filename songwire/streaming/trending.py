"""Top links by distinct users over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import MINUTE_MS, floor_to
from songwire.operators.posts import get_authored_posts, filter_not_null
from songwire.operators.ranking import top_n_per_group
from songwire.settings import StreamSettings, build_backlog_settings, get_service_host
from songwire.sources.tables import stream_for_parsing
from songwire.storage.folders import Batch
from songwire.storage.scratch import new_work_folder
from songwire.storage.tables import UpsertTable
from songwire.streaming.runner import start_job
from songwire.streaming.state import pre_deduplicate

WINDOW_MINUTES = 60
REFRESH_MINUTES = 15
TOP_N = 5


class TrendingLinks(UpsertTable):
    """A table of the top links in each sliding window.

    The stream emits only the counts that a batch changed. Counts never decrease, so a window's new
    top N can be computed from its stored top N and those updates. There is no watermark: a late
    post updates its event-time windows, however old they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "window_start TIMESTAMP, position INT, url STRING, users BIGINT"
        super().__init__(spark, path, schema, ["window_start"], _rank_top_links)

    def start(
        self, records: DataFrame, settings: StreamSettings, host: str = DEFAULT_HOST
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            return {"ranking": self.upsert(batch_df)}

        slide_start_ms = floor_to(
            F.col("posted_ms"), REFRESH_MINUTES * MINUTE_MS
        ).alias("step_ms")
        shares = filter_not_null(get_authored_posts(records, host), "url").select(
            slide_start_ms, "url", "user_id"
        )
        window = F.window(
            F.timestamp_millis("step_ms"),
            f"{WINDOW_MINUTES} minutes",
            f"{REFRESH_MINUTES} minutes",
        )
        counts = (
            pre_deduplicate(shares, shares.columns)
            .select(window["start"].alias("window_start"), "url", "user_id")
            .dropDuplicates()
            .groupBy("window_start", "url")
            .agg(F.count("*").alias("users"))
        )
        return start_job(
            "trending", counts, write_batch, settings, output_mode="update"
        )


def _rank_top_links(counts: DataFrame) -> DataFrame:
    latest_counts = counts.groupBy("window_start", "url").agg(
        F.max("users").alias("users")
    )
    return top_n_per_group(
        latest_counts, ["window_start"], [F.desc("users"), "url"], TOP_N
    )


def stream_trending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five links for each window of the stored topic."""
    work_dir = new_work_folder(spark, "trending")
    settings = build_backlog_settings(spark, work_dir)
    job = TrendingLinks(spark, f"{work_dir}/ranking")
    records = stream_for_parsing(spark, data_dir, "topic_records", settings)
    job.start(records, settings, get_service_host(spark)).awaitTermination()
    return job.read()
