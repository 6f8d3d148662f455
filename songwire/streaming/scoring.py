"""Streaming inference of each post's repost probability."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from songwire import schemas
from songwire.operators.splits import repartition_if_few_splits
from songwire.plans.models import reposts
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import read_for_parsing, stream_table
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import new_work_folder
from songwire.streaming.runner import start_job

_SCORES_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, tweet_id STRING, probability DOUBLE"
)


class RepostScores(AppendFolder):
    """One score per delivered post that has an author and is not itself a repost.

    A score depends only on the post's own message, so the job is stateless and needs no joins.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCORES_SCHEMA)

    def start(
        self,
        records: DataFrame,
        model: LogisticRegressionModel,
        settings: StreamSettings,
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            posts = reposts.with_repost_features(
                repartition_if_few_splits(batch_df)
            ).filter(reposts.is_candidate())
            scores = reposts.with_repost_probability(posts, model).select(
                *schemas.names(_SCORES_SCHEMA)
            )
            return {"scores": self.append(scores, batch)}

        messages = records.select(*schemas.RECORD_ID, "record_value")
        return start_job("repost-scores", messages, write_batch, settings)


def stream_repost_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored topic's posts as a stream, from the holdout start date onward.

    The model is trained only on posts and reposts that arrived before that date.
    """
    work_dir = new_work_folder(spark, "repost-scores")
    settings = build_backlog_settings(spark, work_dir)
    job = RepostScores(spark, f"{work_dir}/scores")
    is_before_holdout = reposts.arrived_before(reposts.HOLDOUT_START_DATE)
    training_records = read_for_parsing(spark, data_dir, "topic_records").filter(
        is_before_holdout
    )
    model = reposts.train_repost_model(reposts.build_labelled_posts(training_records))
    records = stream_table(spark, data_dir, "topic_records", settings)
    job.start(records.filter(~is_before_holdout), model, settings).awaitTermination()
    return job.read()
