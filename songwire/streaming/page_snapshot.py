"""Maintain a lookup table of parsed pages by upserting fetches as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from songwire import schemas
from songwire.operators.pages import newest_pages, newest_per_link
from songwire.settings import StreamSettings, build_backlog_settings
from songwire.sources.tables import stream_table
from songwire.storage.clustered import ClusteredTable, collect_clusters, hash_cluster
from songwire.storage.folders import Batch
from songwire.storage.scratch import Measured, new_work_folder
from songwire.streaming.runner import start_job

_FETCH_SCHEMA = "url STRING, fetch_id BIGINT, fetched_at TIMESTAMP"
# Keep files small, since looking up a link reads a whole file.
_LINKS_PER_FILE = 4096


class LinkTable(ClusteredTable):
    """A table keyed by URL that stores ``fields`` from each link's latest upserted fetch."""

    def __init__(self, spark: SparkSession, path: str, fields: str):
        schema = f"{_FETCH_SCHEMA}, {fields}"
        super().__init__(
            spark,
            path,
            schema,
            ["url"],
            newest_per_link,
            hash_cluster("url"),
            _LINKS_PER_FILE,
        )

    def rows_for(self, links: Measured) -> DataFrame:
        """Return the rows for ``links``, pruning files that cannot contain them."""
        candidates = self.read_clusters(collect_clusters(links.frame, self.cluster))
        return self.merge(candidates.join(links.hinted(), "url", "semi"))


class PageSnapshot(LinkTable):
    """Stores each link's latest usable fetch. Failed or older fetches never overwrite a row."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.PAGE_FIELDS)

    def start(self, fetches: DataFrame, settings: StreamSettings) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
            return {"pages": self.upsert(newest_pages(batch_df))}

        return start_job("page-snapshot", fetches, upsert_batch, settings)


def page_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored fetches into a new page snapshot and return its rows."""
    work_dir = new_work_folder(spark, "page-snapshot")
    settings = build_backlog_settings(spark, work_dir)
    table = PageSnapshot(spark, f"{work_dir}/pages")
    fetches = stream_table(spark, data_dir, "page_fetches", settings)
    table.start(fetches, settings).awaitTermination()
    return table.read()
