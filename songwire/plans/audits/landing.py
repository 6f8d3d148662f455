"""Audits that report silent failures in landing and enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.times import day_of_ms, hour_of, parse_timestamp_ms
from songwire.operators.lookup import join_lookup_table
from songwire.operators.pages import is_successful_fetch
from songwire.operators.posts import filter_not_null
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpointed, checkpoint_with_metrics


def compute_daily_quality(landed: DataFrame) -> DataFrame:
    """Compute blank, partial, duplicate and bad-timestamp counts and lookup rate per landing day.

    A post is new on the day of its first batch; every additional row for it, on any day, is a duplicate.
    """
    has_id = F.col("tweet_id").isNotNull()
    has_link = F.col("url").isNotNull()
    day = day_of_ms(F.col("batch_ms")).alias("day")
    daily_metrics = landed.groupBy(day).agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("batch_ms").alias("batches"),
        F.count_if(~has_id).alias("blank_rows"),
        F.count_if(has_id & F.col("user_id").isNull()).alias("partial_rows"),
        F.count_if(has_id & parse_timestamp_ms(F.col("timestamp_ms")).isNull()).alias(
            "bad_time_rows"
        ),
        F.count("tweet_id").alias("repeat_rows"),
        F.count("url").alias("linked_rows"),
        F.avg(F.when(has_link, F.col("main_title").isNotNull().cast("int"))).alias(
            "lookup_rate"
        ),
    )
    posts = filter_not_null(landed, "tweet_id")
    first_batches = posts.groupBy("tweet_id").agg(F.min("batch_ms").alias("batch_ms"))
    new_posts = first_batches.groupBy(day).agg(F.count("*").alias("new_posts"))
    duplicate_count = F.col("repeat_rows") - F.coalesce("new_posts", F.lit(0))
    joined = daily_metrics.join(new_posts, "day", "left")
    return joined.withColumn("repeat_rows", duplicate_count).drop("new_posts")


def count_hourly_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Count fetches, distinct URLs and failures recovered by a later fetch, per hour and outcome."""
    status = F.col("http_status")
    outcome = (
        F.when(is_successful_fetch(), "ok")
        .when(status.isNull(), "no_answer")
        .when(status == 404, "not_found")
        .when(status == 429, "throttled")
        .when(status.between(500, 599), "server_error")
        .otherwise("other")
    )
    # The success check reads the HTML, so checkpoint the outcomes to scan it only once.
    attempts = checkpointed(
        fetches.select("url", "fetched_at", outcome.alias("outcome"))
    )
    is_ok = F.col("outcome") == "ok"
    latest_successes = (
        attempts.filter(is_ok)
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    failures = join_lookup_table(
        attempts.filter(~is_ok), checkpoint_with_metrics(latest_successes), ["url"]
    )
    return (
        failures.unionByName(attempts.filter(is_ok), allowMissingColumns=True)
        .groupBy(hour_of("fetched_at").alias("hour_start"), "outcome")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("url").alias("urls"),
            F.count_if(F.col("last_ok_at") > F.col("fetched_at")).alias("recovered"),
        )
    )


def landing_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality metrics for the landed rows."""
    return compute_daily_quality(read_table(spark, data_dir, "landed_posts"))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page fetches by hour and outcome, including failures that succeeded on retry."""
    return count_hourly_fetch_outcomes(read_table(spark, data_dir, "page_fetches"))
