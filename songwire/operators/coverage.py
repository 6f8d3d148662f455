"""Daily feature coverage: the fraction of each day's items that have each feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.storage.scratch import checkpointed


def compute_daily_coverage(
    items: DataFrame, features: Column, count_col: str
) -> DataFrame:
    """Return the item count per ``day`` and feature, and its ``share`` of the daily total.

    ``features`` is an array of distinct structs for each item; their fields become columns. A null
    feature is appended to every item, so the daily totals are computed in the same pass.
    """
    exploded = items.select(
        "day", F.explode(F.array_append(features, F.lit(None))).alias("feature")
    )
    counts = checkpointed(exploded.groupBy("day", "feature").count())
    is_total = F.col("feature").isNull()
    # Safe to broadcast: one small row per calendar day, regardless of the number of items.
    totals = F.broadcast(
        counts.filter(is_total).select("day", F.col("count").alias("total"))
    )
    share = (F.col("count") / F.col("total")).alias("share")
    return (
        counts.filter(~is_total)
        .join(totals, "day")
        .select("day", "feature.*", F.col("count").alias(count_col), share)
    )
