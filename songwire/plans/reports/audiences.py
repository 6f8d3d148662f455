"""Reports on audience size, composition and retention."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.evaluation import let
from songwire.functions.text import REPOST_PREFIX
from songwire.functions.times import day_of_ms
from songwire.operators.posts import (
    artist_shares,
    filter_not_null,
    get_timestamped_posts,
)
from songwire.schemas import SONG_TYPE
from songwire.sources.tables import read_table

_DIMENSIONS = ("language", "device", "type")
_DECILES = {"p10_seconds": 1, "median_seconds": 5, "p90_seconds": 9}


def compute_artist_reach(posts: DataFrame) -> DataFrame:
    """Count each artist's distinct posts, reposts, users and titles, and sum the users' followers.

    Each user contributes their maximum follower count once. Grouping sets compute all the distinct
    counts in a single scan.
    """
    distinct_cols = ["tweet_id", "user_id", "song_title"]
    distinct_values = (
        filter_not_null(artist_shares(posts), "tweet_id")
        .withColumn("is_repost", F.col("text_status").startswith(REPOST_PREFIX))
        .groupingSets(
            [["artist", name] for name in distinct_cols], "artist", *distinct_cols
        )
        .agg(
            F.some("is_repost").alias("is_repost"), F.max("follower").alias("follower")
        )
    )
    followers = F.when(F.col("user_id").isNotNull(), F.greatest("follower", F.lit(0)))
    return distinct_values.groupBy("artist").agg(
        F.count("tweet_id").alias("posts"),
        F.count(F.when(F.col("is_repost"), F.col("tweet_id"))).alias("reposts"),
        F.count("user_id").alias("users"),
        F.count("song_title").alias("titles"),
        F.sum(followers).alias("reach"),
    )


def build_audience_cube(posts: DataFrame) -> DataFrame:
    """Count distinct posts and users by language, device and type, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for language, 2 for device and 1 for type.

    A standard cube would shuffle every id eight times. Here each id is shuffled once, to collect
    its dimension combinations. That set is bounded by the number of level 0 output rows, however
    many input rows the id has. Ids with the same set contribute to the same cube cells, so only
    their count is passed downstream.
    """
    id_counts = (
        filter_not_null(posts, "tweet_id")
        .unpivot(list(_DIMENSIONS), ["tweet_id", "user_id"], "kind", "id")
        .filter(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.sort_array(F.collect_set(F.struct(*_DIMENSIONS))).alias("seen_in"))
        .groupBy("kind", "seen_in")
        .agg(F.count("*").alias("ids"))
    )
    cells = _distinct_structs(F.flatten(F.transform("seen_in", _cube_cells)))
    cell_counts = id_counts.select("kind", "ids", F.inline(cells))
    return cell_counts.groupBy("level", *_DIMENSIONS).agg(
        F.sum(F.when(F.col("kind") == "tweet_id", F.col("ids")).otherwise(0)).alias(
            "posts"
        ),
        F.sum(F.when(F.col("kind") == "user_id", F.col("ids")).otherwise(0)).alias(
            "users"
        ),
    )


def _cube_cells(combination: Column) -> Column:
    """Return the ``level`` and dimensions of each cube cell that ``combination`` contributes to."""

    def build_cell(grouping_set: tuple[str, ...]) -> Column:
        level = sum(
            2**bit
            for bit, name in enumerate(reversed(_DIMENSIONS))
            if name not in grouping_set
        )
        values = (
            F.when(F.lit(name in grouping_set), combination[name])
            for name in _DIMENSIONS
        )
        fields = (value.alias(name) for name, value in zip(_DIMENSIONS, values))
        return F.struct(F.lit(level).alias("level"), *fields)

    return F.array(*map(build_cell, _subsets(_DIMENSIONS)))


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate a struct array by sorting, since ``array_distinct`` is quadratic on structs."""

    def drop_adjacent_duplicates(array: Column) -> Column:
        return F.filter(
            array, lambda item, index: ~item.eqNullSafe(F.get(array, index - 1))
        )

    return let(F.sort_array(structs), drop_adjacent_duplicates)


def _subsets(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]


def compute_weekly_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly retention of users who share links, in cohorts by week of first share."""
    week_start = F.trunc(day_of_ms(F.col("posted_ms")), "week")
    user_weeks = (
        get_timestamped_posts(posts, "user_id", "url")
        .select("user_id", week_start.alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("active_users") / cohort_size)


def compute_song_duration_stats(posts: DataFrame) -> DataFrame:
    """Compute the mean and exact p10, p50 and p90 durations of shared songs per language.

    Percentiles come from a histogram of whole seconds, which avoids sorting the individual shares.
    """
    songs = filter_not_null(posts, "tweet_id").filter(
        (F.col("type") == SONG_TYPE) & (F.col("duration") > 0)
    )
    language_window = Window.partitionBy("language")
    histogram = (
        songs.groupBy("language", "duration")
        .agg(F.count_distinct("tweet_id").alias("count"))
        .withColumn("so_far", F.sum("count").over(language_window.orderBy("duration")))
        .withColumn("shares", F.sum("count").over(language_window))
    )
    duration = F.col("duration")
    total_shares = F.col("shares")
    deciles = (
        F.min(F.when(F.col("so_far") * 10 >= total_shares * decile, duration)).alias(
            name
        )
        for name, decile in _DECILES.items()
    )
    mean = F.sum(duration.cast("double") * F.col("count")) / total_shares
    return histogram.groupBy("language", "shares").agg(
        mean.alias("mean_seconds"), *deciles
    )


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's post count, user count and potential reach."""
    return compute_artist_reach(read_table(spark, data_dir, "landed_posts"))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and users by language, device and shared item type, with all subtotals."""
    return build_audience_cube(read_table(spark, data_dir, "landed_posts"))


def sharer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for users who share links."""
    return compute_weekly_retention(read_table(spark, data_dir, "landed_posts"))


def song_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration statistics for the songs shared in each language."""
    return compute_song_duration_stats(read_table(spark, data_dir, "landed_posts"))
