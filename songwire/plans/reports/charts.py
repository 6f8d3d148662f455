"""Rankings of songs, artists and hashtags, based on distinct users or posts, never row counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.evaluation import with_computed_columns
from songwire.functions.text import hashtags, normalize_whitespace
from songwire.functions.times import day_of_ms
from songwire.operators.posts import (
    artist_shares,
    filter_not_null,
    get_timestamped_posts,
)
from songwire.operators.ranking import top_n_per_group
from songwire.schemas import SONG_TYPE
from songwire.sources.tables import read_table
from songwire.storage.scratch import checkpointed, checkpoint_with_metrics

BASELINE_DAYS = 7


def build_daily_song_chart(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top songs by distinct users, with their overall rank on the previous day.

    Ranking a full day would sort it in a single task. Instead, a charting song's previous position
    is the count of songs that ranked at or above it on that day.
    """
    shares = get_timestamped_posts(artist_shares(posts)).filter(
        (F.col("type") == SONG_TYPE) & (F.col("song_title") != "")
    )
    song_keys = ["artist", "song_title"]
    counts = shares.groupBy(day_of_ms(F.col("posted_ms")).alias("day"), *song_keys).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("tweet_id").alias("posts"),
    )
    sort_key = F.struct(-F.col("users"), -F.col("posts"), *song_keys)
    songs = checkpointed(counts).withColumn("standing", sort_key)
    chart = top_n_per_group(songs, ["day"], ["standing"], top_n).drop("standing")

    prev_day_songs = songs.select(
        F.date_add("day", 1).alias("day"), *song_keys, "standing"
    )
    # At most ``top_n`` songs per calendar day.
    returning_songs = checkpoint_with_metrics(
        prev_day_songs.join(chart, ["day", *song_keys], "semi")
    ).hinted()
    prev_positions = (
        prev_day_songs.select("day", F.col("standing").alias("rival"))
        .join(returning_songs, "day")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("day", *song_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return chart.join(prev_positions, ["day", *song_keys], "left").select(
        "day", "position", *song_keys, "users", "posts", "previous_position"
    )


def rank_artists_by_location(posts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each location's top artists by distinct users, with their fraction of its sharers."""
    location = F.lower(normalize_whitespace(F.col("location")))
    shares = with_computed_columns(
        filter_not_null(artist_shares(posts), "location"), {"place": location}
    )
    sharers = (
        shares.filter(F.col("place") != "")
        .select("place", "artist", "user_id")
        .distinct()
    )
    artist_counts = sharers.groupBy("place", "artist").agg(F.count("*").alias("users"))
    location_totals = sharers.groupBy("place").agg(
        F.count_distinct("user_id").alias("all_users")
    )
    top_artists = top_n_per_group(
        artist_counts, ["place"], [F.desc("users"), "artist"], top_n
    )
    share = (F.col("users") / F.col("all_users")).alias("share")
    return top_artists.join(location_totals, "place").select(
        "place", "position", "artist", "users", share
    )


def rank_hashtags_by_artist(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each artist's top hashtags by distinct post count."""
    post_hashtags = (
        filter_not_null(posts, "tweet_id")
        .filter(F.col("artist") != "")
        .select(
            "artist",
            "tweet_id",
            F.explode(hashtags(F.col("text_status"))).alias("hashtag"),
        )
    )
    counts = post_hashtags.groupBy("artist", "hashtag").agg(
        F.count_distinct("tweet_id").alias("posts")
    )
    top_hashtags = top_n_per_group(
        counts, ["artist"], [F.desc("posts"), "hashtag"], top_n
    )
    return top_hashtags.select("artist", "position", "hashtag", "posts")


def detect_breakouts(
    posts: DataFrame, min_users: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return days when an artist's user count reached ``min_lift`` times its prior 7-day average.

    The first week of data is excluded because it has no full baseline week.
    """
    daily_counts = checkpoint_with_metrics(
        get_timestamped_posts(artist_shares(posts))
        .groupBy("artist", day_of_ms(F.col("posted_ms")).alias("day"))
        .agg(F.count_distinct("user_id").alias("users")),
        first_day=F.min(F.unix_date("day")),
    )
    artist_window = Window.partitionBy("artist").orderBy(F.unix_date("day"))
    baseline_window = artist_window.rangeBetween(-BASELINE_DAYS, -1)
    users = F.col("users")
    week_users = F.col("week_users")
    return (
        daily_counts.frame.withColumn(
            "week_users", F.coalesce(F.sum("users").over(baseline_window), F.lit(0))
        )
        .filter((users >= min_users) & (users * BASELINE_DAYS >= week_users * min_lift))
        .filter(
            F.unix_date("day") - F.lit(daily_counts.metrics["first_day"])
            >= BASELINE_DAYS
        )
        .select(
            "artist", "day", "users", (week_users / BASELINE_DAYS).alias("baseline")
        )
        .withColumn("lift", F.try_divide(users, "baseline"))
    )


def daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most shared songs, with the previous day's position."""
    return build_daily_song_chart(read_table(spark, data_dir, "landed_posts"))


def location_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists for each user profile location."""
    return rank_artists_by_location(read_table(spark, data_dir, "landed_posts"))


def artist_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags for each artist."""
    return rank_hashtags_by_artist(read_table(spark, data_dir, "landed_posts"))


def breakout_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an artist's user count spiked above the previous week's daily average."""
    return detect_breakouts(read_table(spark, data_dir, "landed_posts"))
