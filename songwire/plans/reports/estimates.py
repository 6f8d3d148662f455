"""Approximate metrics from compact mergeable sketches, where exact results would need every row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.times import day_of_ms, hour_of
from songwire.operators.messages import with_post_fields
from songwire.operators.posts import artist_shares, get_timestamped_posts
from songwire.schemas import RECORD_ID
from songwire.sources.tables import read_for_parsing, read_table
from songwire.storage.scratch import new_work_folder
from songwire.storage.tables import publish_snapshot

# 2^14 registers: a standard error of 0.8% in 8 KiB at most. Small audiences take a few bytes.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def build_daily_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users who shared each artist on each day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
    return (
        get_timestamped_posts(artist_shares(posts))
        .groupBy("artist", day_of_ms(F.col("posted_ms")).alias("day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_audience_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each artist's distinct ``users`` over an inclusive date range."""
    users = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    return (
        sketches.filter(F.col("day").between(start_date, end_date))
        .groupBy("artist")
        .agg(users)
    )


def estimate_rolling_weekly_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct users over the seven days ending on each day with shares."""
    rolling_window = (
        Window.partitionBy("artist").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    users = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window))
    return sketches.select("artist", "day", users.alias("users_7d"))


def estimate_arrival_delays(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of posting-to-arrival delay per arrival hour."""
    delay = F.unix_millis("arrived_at") - F.col("posted_ms")
    delays = (
        get_timestamped_posts(
            with_post_fields(records, "record_value", through="timestamp_ms")
        )
        .select(
            *RECORD_ID, hour_of("arrived_at").alias("hour_start"), delay.alias("delay")
        )
        .distinct()
    )
    quantiles = F.percentile_approx(
        "delay", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return delays.groupBy("hour_start").agg(
        F.count("*").alias("records"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("delay").alias("max_ms"),
    )


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new table of daily sketches and estimate each artist's rolling 7-day audience."""
    sketches = build_daily_sketches(read_table(spark, data_dir, "landed_posts"))
    return estimate_rolling_weekly_audience(
        publish_snapshot(sketches, new_work_folder(spark, "audience-sketches")).read()
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's hourly arrival delay, to tune how long streams wait for late data."""
    return estimate_arrival_delays(read_for_parsing(spark, data_dir, "topic_records"))
