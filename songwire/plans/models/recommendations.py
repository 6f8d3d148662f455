"""Recommend artists that each user has not shared yet.

A user's *signature* artist is the one with the highest TF-IDF-style weight: shared often by that
user and rarely by others. Users with the same signature form a cluster (the ``circle`` column), and
an artist's score in a cluster is the smoothed fraction of its members who shared that artist. The
model is one count per cluster and artist, so it scales linearly with the number of shares and needs
no pairwise comparison of users or artists.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.times import start_ms
from songwire.operators.lookup import join_lookup_table
from songwire.operators.posts import artist_shares
from songwire.operators.ranking import top_n_per_group, with_rank
from songwire.sources.tables import read_table
from songwire.storage.scratch import Measured, checkpointed, checkpoint_with_metrics

log = logging.getLogger(__name__)

HELD_OUT_FROM = date(2025, 3, 24)
# Weight of the global popularity prior in each cluster, as a pseudo-count of members.
PRIOR_MEMBERS = 15

_RANKS_PER_ROW = 1024


class Recommender:
    """Artist recommender fitted on the ``user_id`` and ``artist`` of historical shares.

    For a user who has shared k artists, the top n unshared artists are within the first k + n of
    any ranking. Only those candidates are evaluated, giving exact results without scoring every
    artist.
    """

    def __init__(self, shares: DataFrame, length: int = 10):
        self.length = length
        self._pairs = checkpointed(shares.groupBy("user_id", "artist").count())
        fan_counts = self._pairs.groupBy("artist").agg(F.count("*").alias("fans"))
        popularity_ranking = with_rank(fan_counts, [], [F.desc("fans"), "artist"])
        self._artists = checkpoint_with_metrics(popularity_ranking, most=F.max("fans"))
        self._liked = join_lookup_table(
            self._pairs, self._artists.select("artist", "fans"), ["artist"]
        )
        tf_idf = F.col("count") * F.log1p(
            F.lit(self._artists.metrics["most"]) / F.col("fans")
        )
        self._users = checkpoint_with_metrics(
            self._liked.groupBy("user_id").agg(
                F.max_by("artist", F.struct(tf_idf, "artist")).alias("circle"),
                (F.count("*") + length).alias("depth"),
            )
        )

    def suggestions(self) -> DataFrame:
        """Return top unshared artists per user: ``user_id``, ``position``, ``artist``, ``score``."""
        return self._best_unshared(self._circle_rankings(), ["circle", "rank"])

    def most_popular(self) -> DataFrame:
        """Return the baseline, with the same columns: each user's most popular unshared artists."""
        ranking = self._artists.select("rank", "artist", F.col("fans").alias("score"))
        return self._best_unshared(ranking, ["rank"])

    def _circle_rankings(self) -> Measured:
        """Rank artists within each cluster. An artist that no member shared is scored by popularity
        alone, so the only candidates needed beyond the cluster's own are the most popular artists.
        """
        clusters = checkpoint_with_metrics(
            self._users.frame.groupBy("circle").agg(
                F.count("*").alias("members"), F.max("depth").alias("depth")
            )
        )
        member_artists = join_lookup_table(
            self._liked, self._users.select("user_id", "circle"), ["user_id"]
        )
        popular_artists = join_lookup_table(
            _explode_ranks(clusters.frame), self._artists, ["rank"], "inner"
        )
        counts = (
            member_artists.unionByName(popular_artists, allowMissingColumns=True)
            .groupBy("circle", "artist", "fans")
            .agg(F.count("user_id").alias("sharing_members"))
        )
        prior = PRIOR_MEMBERS * F.col("fans") / max(self._users.rows, 1)
        score = (F.col("sharing_members") + prior) / (F.col("members") + PRIOR_MEMBERS)
        with_cluster_size = join_lookup_table(counts, clusters, ["circle"])
        scored = with_cluster_size.select("circle", "artist", score.alias("score"))
        return checkpoint_with_metrics(
            with_rank(scored, ["circle"], [F.desc("score"), "artist"])
        )

    def _best_unshared(self, ranking: Measured, join_keys: Sequence[str]) -> DataFrame:
        candidates = join_lookup_table(
            _explode_ranks(self._users.frame), ranking, join_keys, "inner"
        )
        unshared = candidates.join(self._pairs, ["user_id", "artist"], "anti")
        top_artists = top_n_per_group(
            unshared, ["user_id"], [F.desc("score"), "artist"], self.length
        )
        return top_artists.select("user_id", "position", "artist", "score")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into ``rank`` 1 through ``depth``, in two steps to limit array size."""
    chunk_starts = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, "depth"))
    )
    return (
        df.withColumn("first", chunk_starts)
        .withColumn("rank", ranks)
        .drop("first", "depth")
    )


def count_holdout_hits(
    holdout_shares: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Count the user-artist pairs in each named recommendation set that appear in the holdout."""
    join_keys = ["user_id", "artist"]
    tagged_dfs = [
        df.select(*join_keys, F.lit(name).alias("list"))
        for name, df in recommendations.items()
    ]
    hits = reduce(DataFrame.union, tagged_dfs).join(
        holdout_shares.select(*join_keys).distinct(), join_keys
    )
    hit_counts = (
        F.count_if(F.col("list") == name).alias(name) for name in recommendations
    )
    return hits.agg(*hit_counts).first().asDict()


def recommend_artists(
    posts: DataFrame, holdout_start: date = HELD_OUT_FROM
) -> DataFrame:
    """Recommend artists from posts landed before ``holdout_start`` and log the holdout hits."""
    shares = artist_shares(posts)
    is_training = F.col("batch_ms") < start_ms(holdout_start)
    model = Recommender(shares.filter(is_training))
    recommendations = checkpointed(model.suggestions())
    holdout_shares = shares.filter(~is_training)
    hits = count_holdout_hits(
        holdout_shares, model=recommendations, baseline=model.most_popular()
    )
    log.info(
        "recommendations: %(model)d held-out hits, against %(baseline)d by popularity",
        hits,
    )
    return recommendations


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten artists that each user has not shared yet, using collaborative filtering."""
    return recommend_artists(read_table(spark, data_dir, "landed_posts"))
