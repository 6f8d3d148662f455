"""Reconstruct reply threads and compute repost influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import string_at, with_json_fields
from songwire.functions.evaluation import with_computed_columns
from songwire.functions.text import REPOST_PREFIX, extract_reposted_handle
from songwire.operators.graphs import page_rank, find_tree_roots
from songwire.operators.posts import filter_not_null
from songwire.schemas import RECORD_ID
from songwire.sources.tables import read_for_parsing, read_table


def threads(records: DataFrame) -> DataFrame:
    """Return each post's thread ``root_id``, its ``depth``, and whether the root starts the thread
    or is only the earliest available post. A post's parent is taken from its first delivery.
    """
    fields = {
        "node": string_at("$.id_str"),
        "parent": string_at("$.in_reply_to_status_id_str"),
    }
    posts = (
        filter_not_null(with_json_fields(records, "record_value", fields), "node")
        .groupBy("node")
        .agg(F.min_by("parent", F.struct("arrived_at", *RECORD_ID)).alias("parent"))
    )
    return find_tree_roots(posts).selectExpr(
        "node AS tweet_id", "root AS root_id", "CAST(depth AS INT) AS depth", "complete"
    )


def compute_influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute account PageRank, treating each repost as an edge to the original author."""
    text = F.col("text_status")
    reposts = filter_not_null(posts, "tweet_id", "user").filter(
        text.startswith(REPOST_PREFIX)
    )
    endpoints = {
        "source": F.lower("user"),
        "target": F.lower(extract_reposted_handle(text)),
    }
    edges = (
        with_computed_columns(reposts, endpoints)
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct("tweet_id").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "handle", "reposts_received", "score"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every post in the topic to its thread root, with no depth limit."""
    return threads(read_for_parsing(spark, data_dir, "topic_records"))


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by reposts received, giving more weight to those from influential accounts."""
    return compute_influence(read_table(spark, data_dir, "landed_posts"))
