"""Streaming deduplication of post messages repeated by the feed, producer or topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.documents import string_at, with_json_fields
from songwire.functions.text import digest
from songwire.operators.posts import filter_not_null
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import stream_table
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import new_work_folder
from songwire.streaming.runner import start_job
from songwire.streaming.state import pre_deduplicate


class UniquePosts(AppendFolder):
    """Every distinct post message. An edit is another text under the same id, and is kept too.

    The job's state is one digest per message, not its text.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "tweet_id STRING, tweet STRING")

    def start(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            if self.staged(batch):
                # A replayed batch adds no rows, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()
            return {"posts": self.append(batch_df, batch)}

        fields = {"tweet_id": string_at("$.id_str"), "digest": digest("tweet")}
        messages = with_json_fields(
            records.selectExpr("record_value AS tweet"), "tweet", fields
        )
        unique_messages = pre_deduplicate(
            filter_not_null(messages, "tweet_id"), ["digest"]
        ).dropDuplicates(["digest"])
        return start_job(
            "unique-posts",
            unique_messages.select("tweet_id", "tweet"),
            write_batch,
            settings,
        )


def stream_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct post messages in the stored topic."""
    work_dir = new_work_folder(spark, "unique-posts")
    settings = build_backlog_settings(spark, work_dir)
    job = UniquePosts(spark, f"{work_dir}/posts")
    records = stream_table(spark, data_dir, "topic_records", settings)
    job.start(records, settings).awaitTermination()
    return job.read()
