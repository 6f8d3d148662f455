"""Cluster active users into segments by the time of day at which they post."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from songwire.functions.times import DAY_MS, floor_div
from songwire.operators.posts import deduplicate_posts
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpointed

DAY_PARTS = ("night", "morning", "afternoon", "evening")

_CONVERGENCE_THRESHOLD = 0.01

Centroids = Sequence[Sequence[float]]


def posting_profiles(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute the fraction of each active user's posts in each quarter of the UTC day."""
    day_part = floor_div(F.col("posted_ms") % DAY_MS, DAY_MS // len(DAY_PARTS))
    fractions = (
        F.avg((day_part == index).cast("int")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    )
    profiles = (
        deduplicate_posts(posts)
        .groupBy("user_id")
        .agg(F.count("*").alias("posts"), *fractions)
    )
    return profiles.filter(F.col("posts") >= min_posts)


def with_segments(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each profile a ``segment`` using k-means, with at least as many segments as day parts.

    Starts with one centroid per day part and splits the cluster with the highest sum of squared
    errors (SSE) until there are ``num_segments``. Unlike random initialisation, this is
    deterministic. No step can increase the SSE, so the result is never worse than grouping users
    by their peak day part.
    """
    profiles = checkpointed(profiles)
    points = checkpointed(profiles.groupBy(F.array(*DAY_PARTS).alias("point")).count())
    centroids = prev_centroids = [
        [float(part == peak) for part in DAY_PARTS] for peak in DAY_PARTS
    ]
    was_split = True
    while True:
        clusters = _summarise_segments(points, centroids, prev_centroids)
        num_reassigned = sum(cluster.moved for cluster in clusters)
        num_users = sum(cluster.users for cluster in clusters)
        if not clusters or (
            not was_split and num_reassigned <= _CONVERGENCE_THRESHOLD * num_users
        ):
            break
        prev_centroids = centroids
        centroids = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.points > 1]
        was_split = len(centroids) < num_segments and bool(splittable)
        if was_split:
            centroids.append(
                max(splittable, key=lambda cluster: cluster.scatter).outermost
            )
    return profiles.withColumn(
        "segment",
        _find_nearest_centroid(F.array(*DAY_PARTS), prev_centroids)["segment"],
    )


def _summarise_segments(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Collect stats per non-empty segment, including users reassigned since ``prev_centroids``."""
    point, user_count = F.col("point"), F.col("count")
    assigned = points.withColumns(
        {
            "nearest": _find_nearest_centroid(point, centroids),
            "before": _find_nearest_centroid(point, prev_centroids)["segment"],
        }
    )
    is_reassigned = F.col("before") != F.col("nearest.segment")
    mean = (
        F.sum(point[axis] * user_count) / F.sum(user_count)
        for axis in range(len(DAY_PARTS))
    )
    cluster_stats = assigned.groupBy("nearest.segment").agg(
        F.count("*").alias("points"),
        F.sum(user_count).alias("users"),
        F.sum(F.when(is_reassigned, user_count).otherwise(0)).alias("moved"),
        F.array(*mean).alias("mean"),
        F.sum(F.col("nearest.distance") * user_count).alias("scatter"),
        F.max(F.struct("nearest.distance", "point"))["point"].alias("outermost"),
    )
    return sorted(cluster_stats.collect())


def _find_nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index as ``segment``."""

    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("segment"))

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, distance_to_centroid))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with five or more posts, with their posting profile and one of five segments."""
    return with_segments(posting_profiles(read_table(spark, data_dir, "landed_posts")))
