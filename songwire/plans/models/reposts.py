"""Predict at arrival time whether a post will be reposted."""

from datetime import UTC, date, datetime, time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import has_key, string_at
from songwire.operators.messages import with_post_fields
from songwire.schemas import RECORD_ID
from songwire.sources.tables import read_for_parsing
from songwire.storage.scratch import checkpointed, new_work_folder

HOLDOUT_START_DATE = date(2025, 4, 8)

_REGULARISATION = 0.001


def with_repost_features(records: DataFrame) -> DataFrame:
    """Add the post fields and the repost and reply indicators parsed from each message."""
    extra_fields = {
        "is_repost": has_key("$.retweeted_status"),
        "original_id": string_at("$.retweeted_status.id_str"),
        "is_reply": string_at("$.in_reply_to_status_id_str").isNotNull(),
    }
    return with_post_fields(records, "record_value", also=extra_fields)


def is_candidate() -> Column:
    """Return whether a row from ``with_repost_features`` is a post that could be reposted."""
    return F.col("user_id").isNotNull() & ~F.col("is_repost")


def arrived_before(cutoff_date: date) -> Column:
    return F.col("arrived_at") < datetime.combine(cutoff_date, time.min, UTC)


def build_labelled_posts(records: DataFrame) -> DataFrame:
    """Return the first delivery of each original post, with a ``reposted`` label.

    Reposts are keyed by their original's id, so a single aggregation both deduplicates the posts
    and derives the labels, with one parse and no join.
    """
    delivery = F.when(
        is_candidate(), F.struct("arrived_at", *RECORD_ID, "follower", "is_reply")
    )
    posts = (
        with_repost_features(records)
        .filter(is_candidate() | F.col("original_id").isNotNull())
        .groupBy(F.coalesce("original_id", "tweet_id").alias("tweet_id"))
        .agg(F.min(delivery).alias("first"), F.some("is_repost").alias("reposted"))
    )
    return posts.filter(F.col("first").isNotNull()).select(
        "tweet_id", "first.*", "reposted"
    )


def train_repost_model(posts: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of ``build_labelled_posts``.

    Identical examples are aggregated into a single weighted row.
    """
    examples = posts.select(
        "follower", "is_reply", "reposted", F.lit(1.0).alias("weight")
    )
    # A weak prior for both classes keeps the model defined if one or both are missing from the data.
    prior = posts.sparkSession.range(2, numPartitions=1).selectExpr(
        "0", "false", "id = 1", "0.01D"
    )
    weighted_examples = (
        examples.union(prior)
        .groupBy(
            "follower", "is_reply", F.col("reposted").cast("double").alias("label")
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("features", array_to_vector(F.array(*_build_feature_columns())))
    )
    estimator = LogisticRegression(weightCol="weight", regParam=_REGULARISATION)
    return estimator.fit(checkpointed(weighted_examples))


def with_repost_probability(
    posts: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add the repost ``probability`` to a batch or streaming DataFrame with repost features."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _build_feature_columns())
    )
    return posts.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def _build_feature_columns() -> list[Column]:
    return [F.log1p(F.greatest("follower", F.lit(0))), F.col("is_reply").cast("double")]


def predict_reposts(
    records: DataFrame, model_path: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on posts that arrived before ``holdout_start``, save the model, and score the rest."""
    posts = checkpointed(build_labelled_posts(records))
    is_training = arrived_before(holdout_start)
    model = train_repost_model(posts.filter(is_training))
    model.save(model_path)
    scored = with_repost_probability(posts.filter(~is_training), model)
    return scored.select("tweet_id", "follower", "reposted", "probability")


def repost_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's holdout posts with their predicted repost probability and actual label."""
    records = read_for_parsing(spark, data_dir, "topic_records")
    return predict_reposts(records, new_work_folder(spark, "repost-model"))
