"""One-day-ahead forecast of the number of users who share each artist.

The forecast is a weighted average of the previous day's count and the trailing weekly mean, with
a single weight for all artists. It is bounded by those two values, so it is never negative and
cannot diverge.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.times import day_of_ms, start_ms
from songwire.operators.posts import artist_shares
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2025, 3, 24)
DAYS_PER_WEEK = 7


def build_daily_history(posts: DataFrame, last_day: date) -> DataFrame:
    """Build each artist's daily ``users`` series from ``first_day`` to ``last_day``, zero-filling
    days without shares. The ``yesterday`` and ``week_mean`` features use only earlier days.
    """
    shares = artist_shares(posts).filter(
        F.col("batch_ms") < start_ms(last_day + timedelta(1))
    )
    active_days = shares.groupBy(
        "artist", day_of_ms(F.col("batch_ms")).alias("active_day")
    ).agg(F.count_distinct("user_id").alias("users"))
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("artist").orderBy("active_day")
    )
    fill_until = F.coalesce(F.date_sub(next_active_day, 1), F.lit(last_day))
    is_active = F.col("day") == F.col("active_day")
    daily_users = (
        active_days.withColumn("quiet_until", fill_until)
        .withColumn("day", F.explode(F.sequence("active_day", "quiet_until")))
        .withColumn("users", F.when(is_active, F.col("users")).otherwise(0))
    )
    artist_window = Window.partitionBy("artist").orderBy("day")
    trailing_week_sum = F.coalesce(
        F.sum("users").over(artist_window.rowsBetween(-DAYS_PER_WEEK, -1)), F.lit(0)
    )
    return daily_users.select(
        "artist",
        "day",
        "users",
        F.min("day").over(artist_window).alias("first_day"),
        F.lag("users", default=0).over(artist_window).alias("yesterday"),
        (trailing_week_sum / DAYS_PER_WEEK).alias("week_mean"),
    )


def fit_weight(history: DataFrame) -> float:
    """Fit the weight of ``yesterday`` by least squares on ``history``, clipped to [0, 1]."""
    feature = F.col("yesterday") - F.col("week_mean")
    target = F.col("users") - F.col("week_mean")
    weight = history.agg(
        F.try_divide(F.sum(feature * target), F.sum(feature * feature))
    ).first()[0]
    return min(max(weight or 0.0, 0.0), 1.0)


def compute_rmse(df: DataFrame, *prediction_cols: str) -> dict[str, float | None]:
    """Compute the RMSE of each column in ``prediction_cols`` against ``users``."""
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("users")) ** 2)) for name in prediction_cols
    )
    return df.agg(*rmse_exprs).toDF(*prediction_cols).first().asDict()


def forecast_shares(
    posts: DataFrame,
    holdout_start: date = HOLDOUT_START_DATE,
    holdout_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Fit on the days before ``holdout_start``, then forecast each of the next ``holdout_days`` days
    for every artist seen before the holdout. Log the RMSE of the forecast and of both baselines.
    """
    day = F.col("day")
    last_day = holdout_start + timedelta(holdout_days - 1)
    history = checkpoint_with_metrics(
        build_daily_history(posts, last_day), start=F.min(F.unix_date(day))
    )
    # Skip the first week of data: its weekly mean is too low and would bias the fit toward yesterday.
    has_full_week = F.unix_date(day) - F.lit(history.metrics["start"]) >= DAYS_PER_WEEK
    weight = fit_weight(history.frame.filter(has_full_week & (day < holdout_start)))

    holdout = history.frame.filter(
        (day >= holdout_start) & (F.col("first_day") < holdout_start)
    )
    weighted_avg = weight * F.col("yesterday") + (1 - weight) * F.col("week_mean")
    forecasts = holdout.withColumn("forecast", weighted_avg)
    log.info(
        "forecast: held-out RMSE %(forecast)s, against %(yesterday)s by the previous day "
        "and %(week_mean)s by the weekly mean",
        compute_rmse(forecasts, "forecast", "yesterday", "week_mean"),
    )
    return forecasts.select("artist", "day", "users", "forecast")


def artist_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast and actual user counts per artist for each day of the holdout week."""
    return forecast_shares(read_table(spark, data_dir, "landed_posts"))
