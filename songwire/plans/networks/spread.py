"""Measure the reach and speed of reposts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import string_at
from songwire.operators.lookup import join_lookup_table
from songwire.operators.messages import with_post_fields
from songwire.operators.posts import filter_not_null, get_timestamped_posts
from songwire.operators.ranking import with_rank
from songwire.sources.tables import read_for_parsing
from songwire.storage.scratch import checkpointed, checkpoint_with_metrics


def compute_repost_spread(records: DataFrame) -> DataFrame:
    """Compute repost, user and follower counts and first, median and last repost times per original.

    The half-life is measured from the original's timestamp, and is null if the original is missing.
    Reposts are deduplicated to their earliest timestamp. The median comes from a distributed
    ranking, which tolerates skew when one post receives most of the reposts.
    """
    extra_fields = {"original_id": string_at("$.retweeted_status.id_str")}
    parsed = with_post_fields(
        records, "record_value", through="follower", also=extra_fields
    )
    columns = "original_id", "tweet_id", "user_id", "follower", "posted_ms"
    posts = checkpointed(get_timestamped_posts(parsed, "user_id").select(*columns))
    repost_records = filter_not_null(posts, "original_id")
    reposts = repost_records.groupBy("original_id", "tweet_id").agg(
        F.min("posted_ms").alias("ms")
    )
    totals = reposts.groupBy("original_id").agg(
        F.count("*").alias("reposts"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    ranked = with_rank(reposts, ["original_id"], ["ms", "tweet_id"])
    ranked_with_totals = join_lookup_table(
        ranked, checkpoint_with_metrics(totals), ["original_id"], sample=repost_records
    )
    audiences = (
        repost_records.groupBy("original_id", "user_id")
        .agg(F.greatest(F.max("follower"), F.lit(0)).alias("followers"))
        .groupBy("original_id")
        .agg(F.count("*").alias("users"), F.sum("followers").alias("reach"))
    )
    originals = posts.groupBy(F.col("tweet_id").alias("original_id"))
    return (
        ranked_with_totals.filter("rank = (reposts + 1) DIV 2")
        .join(audiences, "original_id")
        .join(
            originals.agg(F.min("posted_ms").alias("posted_ms")), "original_id", "left"
        )
        .selectExpr(
            "original_id",
            "posted_ms",
            "reposts",
            "users",
            "reach",
            "first_ms",
            "ms AS half_ms",
            "last_ms",
            "ms - posted_ms AS half_life_ms",
        )
    )


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and timing metrics for each reposted post in the topic."""
    return compute_repost_spread(read_for_parsing(spark, data_dir, "topic_records"))
