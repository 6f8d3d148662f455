"""Detect accounts and campaigns that distort share counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.evaluation import with_computed_columns
from songwire.functions.text import REPOST_PREFIX, slogan
from songwire.functions.times import MINUTE_MS, day_of_ms, floor_div
from songwire.operators.posts import deduplicate_posts, get_timestamped_posts
from songwire.sources.tables import read_table


def detect_bursts(
    posts: DataFrame, window_ms: int = 10 * MINUTE_MS, min_posts: int = 10
) -> DataFrame:
    """Return users with at least ``min_posts`` posts in a sliding window, and their peak window.

    A window that starts in one time bucket of ``window_ms`` ends no later than the next. Each
    timestamp is therefore copied into the previous bucket, and no window partition spans more than
    two buckets.
    """
    timestamp_counts = deduplicate_posts(posts).groupBy("user_id", "posted_ms").count()
    time_bucket = floor_div(F.col("posted_ms"), window_ms)
    bucket_window = Window.partitionBy("user_id", "block").orderBy("posted_ms")
    # Two cumulative sums take linear time, whereas a sliding frame is recomputed for each row.
    count_through_end, count_before_start = (
        F.sum("count").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (window_ms - 1, -1)
    )
    window_counts = (
        timestamp_counts.withColumn(
            "block", F.explode(F.array(time_bucket, time_bucket - 1))
        )
        .withColumn(
            "size", count_through_end - F.coalesce(count_before_start, F.lit(0))
        )
        .filter(F.col("block") == time_bucket)
    )
    peaks = window_counts.groupBy("user_id").agg(
        F.sum("count").alias("posts"),
        F.max("size").alias("peak_posts"),
        F.min_by("posted_ms", F.struct(-F.col("size"), "posted_ms")).alias(
            "peak_start_ms"
        ),
    )
    return peaks.filter(F.col("peak_posts") >= min_posts)


def detect_campaigns(posts: DataFrame, min_users: int = 5) -> DataFrame:
    """Return links that at least ``min_users`` accounts posted with the same wording on one day.

    Reposts are excluded because they inherently repeat the original's text.
    """
    text = F.col("text_status")
    originals = get_timestamped_posts(posts, "user_id", "url").filter(
        ~text.startswith(REPOST_PREFIX)
    )
    candidates = (
        with_computed_columns(originals, {"slogan": slogan(text)})
        .filter(F.col("slogan") != "")
        .groupBy(day_of_ms(F.col("posted_ms")).alias("day"), "url", "slogan")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.min("posted_ms").alias("first_ms"),
            F.max("posted_ms").alias("last_ms"),
        )
    )
    return candidates.filter(F.col("users") >= min_users)


def flooding_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with ten or more posts within ten minutes."""
    return detect_bursts(read_table(spark, data_dir, "landed_posts"))


def chart_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that five or more accounts posted with the same wording on one day."""
    return detect_campaigns(read_table(spark, data_dir, "landed_posts"))
