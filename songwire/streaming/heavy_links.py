"""Find the stream's heavy-hitter links in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songwire.functions.links import DEFAULT_HOST
from songwire.operators.messages import get_linked_records
from songwire.settings import StreamSettings, build_backlog_settings, get_service_host
from songwire.sources.tables import stream_table
from songwire.storage.folders import Batch
from songwire.storage.scratch import new_work_folder
from songwire.storage.tables import SnapshotTable
from songwire.streaming.runner import start_job

HEAVY_HITTER_THRESHOLD = 0.004

# This many items fit a sketch of 8,192 counters, which overestimates by at most 3.5 / 8,192 of all
# rows (0.043%). Fewer than 300 links can then reach HEAVY_HITTER_THRESHOLD, so all are candidates.
_MAX_TRACKED_LINKS = 6000
_MAX_CANDIDATES = 400


class HeavyHitterLinks(SnapshotTable):
    """Tracks links that appear in approximately 0.4% or more of all linked rows.

    Links at or above 0.5% are always included, and links below 0.3% never are. The only state is
    one frequent-items sketch and one exact count. Each task builds a partial sketch of its own
    rows, so the links themselves are never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "url STRING, estimated_rows BIGINT, linked_rows BIGINT"
        )

    def start(
        self, records: DataFrame, settings: StreamSettings, host: str = DEFAULT_HOST
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            links = batch_df.select(
                F.inline("leaders").alias("url", "estimated_rows"), "linked_rows"
            )
            heavy_hitters = links.filter(
                F.col("estimated_rows") >= F.col("linked_rows") * HEAVY_HITTER_THRESHOLD
            )
            return {"links": self.replace(heavy_hitters)}

        top_k = F.call_function(
            "approx_top_k", "url", F.lit(_MAX_CANDIDATES), F.lit(_MAX_TRACKED_LINKS)
        )
        summary = get_linked_records(records, host).agg(
            top_k.alias("leaders"), F.count("*").alias("linked_rows")
        )
        return start_job(
            "heavy-links", summary, write_batch, settings, output_mode="complete"
        )


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored topic's heavy-hitter links with their estimated row counts."""
    work_dir = new_work_folder(spark, "heavy-links")
    settings = build_backlog_settings(spark, work_dir)
    job = HeavyHitterLinks(spark, f"{work_dir}/links")
    records = stream_table(spark, data_dir, "topic_records", settings)
    job.start(records, settings, get_service_host(spark)).awaitTermination()
    return job.read()
