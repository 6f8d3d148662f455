"""Consume a topic into the raw archive and the clean datasets."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.schemas import CLEAN_COLUMNS
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.topics import Delivery, StartPosition, Topic, open_stored_topic
from songwire.storage import files
from songwire.storage.folders import Batch, CleanDatasets, RawArchive
from songwire.storage.ledger import PartitionState
from songwire.storage.scratch import cached, new_work_folder
from songwire.streaming.commits import CommitLog, OffsetCommitter, get_latest_commits
from songwire.streaming.enrichers import Enricher, create_static_enricher
from songwire.streaming.runner import QueryGroup, start_job

OUTPUTS = ("raw", "clean")


def start_consumer(
    topic: Topic,
    settings: StreamSettings,
    *,
    archive: RawArchive | None = None,
    datasets: CleanDatasets | None = None,
    enricher: Enricher | None = None,
    commits: CommitLog | None = None,
    start: StartPosition = "latest",
    in_step: bool = False,
) -> QueryGroup:
    """Start writing raw messages to ``archive``, clean rows to ``datasets``, or both.

    Each output has its own query and checkpoint, and both use the starting offsets of whichever
    ran first. Each therefore receives every message exactly once, whether they run concurrently,
    separately or alternately. Offsets written to both outputs are committed to ``commits``, for
    lag monitoring and so that another run can resume from them.

    With ``in_step``, a single query reads each batch once and writes it to both outputs. They then
    share offsets and cannot run separately, so a checkpoint cannot be reused across the two modes.
    """
    if archive is None and datasets is None:
        raise ValueError("the consumer needs an archive, clean datasets or both")
    if datasets is not None and enricher is None:
        raise ValueError("clean datasets need an enricher")
    if in_step and (archive is None or datasets is None):
        raise ValueError("in_step needs both an archive and clean datasets")
    _validate_checkpoint(topic.spark, settings, in_step)
    offsets_dir = f"{settings.checkpoint_of('consumer')}/reached"
    offset_states = {
        output: PartitionState(topic.spark, f"{offsets_dir}/{output}")
        for output in OUTPUTS
    }
    committer = commits and OffsetCommitter(commits, offset_states)

    def write_raw(messages: DataFrame, batch: Batch) -> int:
        return archive.append(messages.toDF("tweet"), batch)

    def write_clean(messages: DataFrame, batch: Batch) -> int:
        return datasets.write(enricher.clean(messages, batch), batch)

    writers = {"raw": archive and write_raw, "clean": datasets and write_clean}

    def start_query(*outputs: str) -> StreamingQuery:
        def write_batch(messages: DataFrame, batch: Batch) -> dict[str, int]:
            return {output: writers[output](messages, batch) for output in outputs}

        def write_and_track_offsets(
            batch_df: DataFrame, batch: Batch
        ) -> dict[str, Delivery]:
            with cached(batch_df) as records:
                counts = write_batch(records.select("record_value"), batch)
                base_delivery = Delivery.of(records, rows=0)
            deliveries = {
                output: replace(base_delivery, rows=count)
                for output, count in counts.items()
            }
            if committer:
                for output, delivery in deliveries.items():
                    committer.stored(output, batch, delivery)
            return deliveries

        job = _job_name(*outputs)
        records = topic.stream("consumer", settings, start)
        output_name = None if in_step else outputs[0]
        if in_step or committer or settings.progress:
            return start_job(
                job, records, write_and_track_offsets, settings, output=output_name
            )
        return start_job(
            job,
            records.select("record_value"),
            write_batch,
            settings,
            output=output_name,
        )

    if in_step:
        return QueryGroup(settings, [partial(start_query, *OUTPUTS)])
    starters = [
        partial(start_query, output) for output, writer in writers.items() if writer
    ]
    return QueryGroup(settings, starters)


def _job_name(*outputs: str) -> str:
    return "-".join(["consumer", *outputs])


def _validate_checkpoint(
    spark: SparkSession, settings: StreamSettings, in_step: bool
) -> None:
    """Reject a checkpoint from the other ``in_step`` mode, as switching would write duplicates."""
    other_jobs = map(_job_name, OUTPUTS) if in_step else [_job_name(*OUTPUTS)]
    if any(files.exists(spark, settings.checkpoint_of(job)) for job in other_jobs):
        raise ValueError(
            f"the checkpoint {settings.checkpoint} needs in_step={not in_step}"
        )


def compute_control_totals(df: DataFrame, output: str) -> DataFrame:
    """Compute per-column counts and totals for reconciling two copies of an output.

    ``control_total`` is the sum of values for a numeric column, or of lengths for a string column.
    """

    def build_column_totals(name: str, dtype: str) -> Column:
        amount = F.length(name) if dtype == "string" else F.col(name)
        return F.struct(
            F.lit(output).alias("output"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("stored_rows"),
            F.count(name).alias("filled_rows"),
            F.coalesce(F.sum(amount), F.lit(0)).alias("control_total"),
        )

    column_totals = F.array(
        *(build_column_totals(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(column_totals.alias("totals")).select(F.inline("totals"))


def raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored topic into a new raw archive and return its rows."""
    work_dir = new_work_folder(spark, "consumer")
    archive = RawArchive(spark, f"{work_dir}/raw")
    _drain(spark, data_dir, work_dir, archive=archive)
    return archive.read()


def clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored topic into new clean datasets and return their rows."""
    work_dir = new_work_folder(spark, "consumer")
    datasets = CleanDatasets(spark, f"{work_dir}/clean")
    _drain(spark, data_dir, work_dir, datasets=datasets)
    return datasets.read().select(*CLEAN_COLUMNS)


def land_raw_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored topic into both outputs and return their control totals."""
    work_dir = new_work_folder(spark, "consumer")
    archive = RawArchive(spark, f"{work_dir}/raw")
    datasets = CleanDatasets(spark, f"{work_dir}/clean")
    _drain(spark, data_dir, work_dir, archive=archive, datasets=datasets)
    clean_totals = compute_control_totals(
        datasets.read().select(*CLEAN_COLUMNS), "clean"
    )
    return compute_control_totals(archive.read(), "raw").unionByName(clean_totals)


def publish_group_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stored topic into both outputs and return the latest commits from a new log."""
    work_dir = new_work_folder(spark, "consumer")
    archive = RawArchive(spark, f"{work_dir}/raw")
    datasets = CleanDatasets(spark, f"{work_dir}/clean")
    commits = CommitLog(spark, f"{work_dir}/commits")
    _drain(
        spark,
        data_dir,
        work_dir,
        in_step=True,
        archive=archive,
        datasets=datasets,
        commits=commits,
    )
    return get_latest_commits(commits.read()).drop("commit_id", "committed_at")


def _drain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    in_step: bool = False,
    **outputs: RawArchive | CleanDatasets | CommitLog,
) -> None:
    start_consumer(
        open_stored_topic(spark, data_dir),
        build_backlog_settings(spark, work_dir),
        enricher=create_static_enricher(spark, data_dir),
        start="earliest",
        in_step=in_step,
        **outputs,
    ).awaitTermination()
