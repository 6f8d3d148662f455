"""Backfill landed rows whose page lookup failed, using pages fetched since then."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire import schemas
from songwire.operators.enrichment import build_page_index
from songwire.operators.lookup import join_lookup_table
from songwire.operators.pages import get_pages_for_links
from songwire.sources.tables import read_table, table_path
from songwire.storage.scratch import Measured, checkpointed, new_work_folder
from songwire.storage.tables import SnapshotTable


def is_failed_lookup() -> Column:
    """Return whether a row has a URL but a null title. An empty title means the page was found."""
    return F.col("url").isNotNull() & F.col("main_title").isNull()


def repair_lookups(landed: DataFrame, pages: Measured) -> DataFrame:
    """Return all landed rows, backfilling page columns and setting ``repaired`` where possible.

    Only failed lookups are joined to the index from ``build_page_index``, so most of the table is
    never shuffled. Rows repaired by an earlier run keep their ``repaired`` flag.
    """
    if "repaired" not in landed.columns:
        landed = landed.withColumn("repaired", F.lit(False))
    failed_lookups = landed.filter(is_failed_lookup())
    if not pages.fits_broadcast:
        # A salted join reads its input twice, so checkpoint to avoid a second full table scan.
        failed_lookups = checkpointed(failed_lookups)
    pages = pages.select("url", F.struct(*schemas.PAGE_COLUMNS).alias("page"))
    has_page = F.col("page").isNotNull()
    backfilled_cols = {
        name: F.when(has_page, F.col("page")[name]).otherwise(F.col(name))
        for name in schemas.PAGE_COLUMNS
    }
    retried = join_lookup_table(failed_lookups, pages, ["url"]).withColumns(
        backfilled_cols | {"repaired": has_page}
    )
    return landed.filter(~is_failed_lookup()).unionByName(retried.drop("page"))


def repaired_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table that ``write_repaired`` writes under ``path``."""
    schema = f"{schemas.LANDED_POSTS}, repaired BOOLEAN"
    return SnapshotTable(spark, table_path(path, "landed_posts"), schema)


def write_repaired(landed: DataFrame, fetches: DataFrame, path: str) -> SnapshotTable:
    """Backfill ``landed`` and overwrite the landed table under ``path``, which may be its source."""
    table = repaired_table(landed.sparkSession, path)
    pages = build_page_index(
        get_pages_for_links(landed.filter(is_failed_lookup()), fetches)
    )
    table.replace(repair_lookups(landed, pages))
    return table


def enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the landed table with failed page lookups backfilled."""
    landed = read_table(spark, data_dir, "landed_posts")
    fetches = read_table(spark, data_dir, "page_fetches")
    return write_repaired(landed, fetches, new_work_folder(spark, "backfill")).read()
