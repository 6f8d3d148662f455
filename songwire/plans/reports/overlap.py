"""Measure audience overlap between the most shared artists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.text import string_array_literal
from songwire.operators.posts import artist_shares
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpointed


def compute_audience_overlap(posts: DataFrame, top_n: int = 100) -> DataFrame:
    """Compute pairwise common users and Jaccard similarity for the top artists by audience size.

    Per-user artist pairs are never materialised. Each user becomes one row of a binary matrix X
    with a column per top artist, and each task accumulates the co-occurrence matrix ``X.T @ X``.
    """
    sharers = checkpointed(artist_shares(posts).select("artist", "user_id").distinct())
    audiences = sharers.groupBy("artist").count()
    top_artists = sorted(audiences.orderBy(F.desc("count"), "artist").take(top_n))
    names = string_array_literal([name for name, _ in top_artists])
    sizes = F.lit([size for _, size in top_artists]).cast("array<bigint>")

    artist_indices_by_user = (
        sharers.filter(F.col("artist").isin([name for name, _ in top_artists]))
        .groupBy("user_id")
        .agg(
            F.collect_list(F.array_position(names, F.col("artist")) - 1).alias(
                "columns"
            )
        )
    )
    pairs = _count_cooccurrences(
        artist_indices_by_user.select("columns"), len(top_artists)
    )
    a = F.col("a")
    b = F.col("b")
    common_users = F.col("common_users")
    return pairs.select(
        names[a].alias("artist_a"),
        names[b].alias("artist_b"),
        sizes[a].alias("users_a"),
        sizes[b].alias("users_b"),
        common_users,
        (common_users / (sizes[a] + sizes[b] - common_users)).alias("overlap"),
    )


def _count_cooccurrences(df: DataFrame, num_columns: int) -> DataFrame:
    """For each index pair ``a`` < ``b``, count the rows whose ``columns`` array contains both."""

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((num_columns, num_columns), np.int64)
        for batch in batches:
            indices = batch["columns"]
            matrix = np.zeros((batch.num_rows, num_columns))
            matrix[
                indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()
            ] = 1
            cooccurrences += (matrix.T @ matrix).astype(np.int64)
        a, b = np.nonzero(np.triu(cooccurrences, 1))
        yield pa.record_batch({"a": a, "b": b, "count": cooccurrences[a, b]})

    partial_counts = df.mapInArrow(
        count_partition_pairs, "a BIGINT, b BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("count").alias("common_users"))


def top_artist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise audience overlap of the 100 most shared artists."""
    return compute_audience_overlap(read_table(spark, data_dir, "landed_posts"))
