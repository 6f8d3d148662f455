"""Resume from a consumer group's commits, archiving unread records and updating its offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.operators.ranking import max_row_per_key
from songwire.schemas import RECORD_ID
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import read_table
from songwire.sources.topics import POSITIONS_SCHEMA, Topic, open_stored_topic
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import cached, new_work_folder
from songwire.storage.tables import UpsertTable
from songwire.streaming.commits import DEFAULT_GROUP, get_latest_commits
from songwire.streaming.runner import start_job


def record_archive(spark: SparkSession, path: str) -> AppendFolder:
    """Return an archive that stores each message with its topic partition and offset."""
    schema = "partition_id BIGINT, record_offset BIGINT, tweet STRING"
    return AppendFolder(spark, path, schema, "avro")


def position_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that keeps the highest ``next_offset`` per consumer group and partition."""
    keys = ["group_name", "partition_id"]
    return UpsertTable(
        spark,
        path,
        f"group_name STRING, {POSITIONS_SCHEMA}",
        keys,
        lambda df: max_row_per_key(df, keys, ["next_offset"]),
    )


def resolve_start_positions(
    commits: DataFrame, positions: DataFrame, group: str
) -> DataFrame:
    """Return the offset to resume from in each partition that ``group`` has read.

    The latest commit is used even if an older one has a higher offset, as rewinds are deliberate.
    Records between that commit and this job's saved ``positions`` are skipped as already archived.
    """
    in_group = F.col("group_name") == group
    latest_commits = get_latest_commits(commits.filter(in_group))
    offsets = latest_commits.unionByName(
        positions.filter(in_group), allowMissingColumns=True
    )
    return offsets.groupBy("partition_id").agg(
        F.max("next_offset").alias("next_offset")
    )


def start_from_commits(
    topic: Topic,
    commits: DataFrame,
    archive: AppendFolder,
    positions: UpsertTable,
    settings: StreamSettings,
    group: str = DEFAULT_GROUP,
) -> StreamingQuery:
    """Archive the records that ``group`` has not read, and save the positions after each batch.

    A partition for which the group has no commit starts at its latest offset.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        with cached(batch_df) as records:
            archived_count = archive.append(records, batch)
            end_offsets = records.groupBy("partition_id").agg(
                F.lit(group).alias("group_name"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
            return {
                "archive": archived_count,
                "positions": positions.upsert(end_offsets),
            }

    unread_df = topic.stream(
        "resume", settings, resolve_start_positions(commits, positions.read(), group)
    )
    records = unread_df.select(*RECORD_ID, F.col("record_value").alias("tweet"))
    return start_job("resume", records, write_batch, settings)


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the default consumer group on the stored topic and return the new archive's rows."""
    work_dir = new_work_folder(spark, "resume")
    archive = record_archive(spark, f"{work_dir}/archive")
    start_from_commits(
        open_stored_topic(spark, data_dir),
        read_table(spark, data_dir, "offset_commits"),
        archive,
        position_table(spark, f"{work_dir}/positions"),
        build_backlog_settings(spark, work_dir),
    ).awaitTermination()
    return archive.read()
