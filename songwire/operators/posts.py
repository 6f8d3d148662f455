"""Filter and deduplicate posts for reports and live counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import parse_timestamp_ms
from songwire.operators.messages import with_link, with_post_fields
from songwire.operators.ranking import max_row_per_key
from songwire.schemas import LANDED_COLUMNS


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that can be pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def get_timestamped_posts(posts: DataFrame, *required_cols: str) -> DataFrame:
    """Return posts with non-null ``required_cols`` and a valid timestamp, added as ``posted_ms``."""
    timestamped = posts.withColumn(
        "posted_ms", parse_timestamp_ms(F.col("timestamp_ms"))
    )
    return filter_not_null(timestamped, *required_cols, "posted_ms")


def get_authored_posts(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return the user, time, post id and URL of topic records with an author and valid timestamp."""
    linked = with_link(records, "record_value", host)
    posts = with_post_fields(linked, "record_value", through="user_id")
    return get_timestamped_posts(posts, "user_id").select(
        "user_id", "posted_ms", "tweet_id", "url"
    )


def artist_shares(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null ``user_id`` and a non-empty ``artist``."""
    return filter_not_null(posts, "user_id").filter(F.col("artist") != "")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``user_id`` and ``tweet_id``, keeping the earliest ``posted_ms``."""
    timestamped = get_timestamped_posts(posts, "user_id", "tweet_id")
    return timestamped.groupBy("user_id", "tweet_id").agg(
        F.min("posted_ms").alias("posted_ms")
    )


def latest_versions(posts: DataFrame, *preferring: str) -> DataFrame:
    """Return one row per landed post: the highest by ``preferring``, with ties going to the latest."""
    order = [*preferring, *(name for name in LANDED_COLUMNS if name != "tweet_id")]
    return max_row_per_key(filter_not_null(posts, "tweet_id"), ["tweet_id"], order)
