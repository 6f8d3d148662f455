"""Catalog tables for the music service's items, built from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.evaluation import with_computed_columns
from songwire.functions.links import item_id, extract_item_kind
from songwire.operators.ordered import Ordered
from songwire.operators.pages import FETCH_ORDER, extract_page_fields
from songwire.sources.tables import read_for_parsing
from songwire.storage.scratch import checkpointed, new_work_folder
from songwire.storage.tables import publish_snapshot

_SONG_COLUMNS = ("song_title", "artist", "duration")


def build_catalog_items(fetches: DataFrame) -> DataFrame:
    """Return one row per track, album, playlist, episode or artist, aggregated across its URLs.

    Metadata comes from the latest fetch with a title, so a consent page cannot null it out.
    """
    url = F.col("url")
    pages = with_computed_columns(
        extract_page_fields(fetches),
        {"kind": extract_item_kind(url), "item_id": item_id(url)},
    )
    has_title = F.col("song_title").isNotNull().alias("has_title")
    items = (
        pages.filter(F.col("kind") != "")
        .groupBy("kind", "item_id")
        .agg(
            F.count_distinct("url").alias("links"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(F.struct(has_title, *FETCH_ORDER, *_SONG_COLUMNS)).alias("best"),
        )
    )
    return items.select("*", *(f"best.{name}" for name in _SONG_COLUMNS)).drop("best")


def build_page_versions(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each URL's title, artist and duration."""
    pages = extract_page_fields(fetches).select(
        "url", *FETCH_ORDER, F.struct(*_SONG_COLUMNS).alias("song")
    )
    lagged = Ordered.in_ranges(checkpointed(pages), ["url"], FETCH_ORDER).with_previous(
        "song"
    )
    is_change = ~F.col("song").eqNullSafe(F.col("previous.song"))
    versioned = (
        lagged.stored().with_running("version", F.sum, is_change.cast("int")).rows
    )
    # A version's first fetch also closes the previous version, so it is exploded into both groups.
    closes_previous = is_change & (F.col("version") > 1)
    closing_flags = F.when(closes_previous, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_closing = F.col("closing")
    versions = (
        versioned.withColumn("closing", F.explode(closing_flags))
        .groupBy(
            "url",
            (F.col("version") - is_closing.cast("int")).cast("int").alias("version"),
        )
        .agg(
            F.max(F.when(~is_closing, F.col("song"))).alias("song"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(is_closing, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(~is_closing).alias("fetches"),
        )
    )
    return versions.select(
        "url", "version", "song.*", "valid_from", "valid_to", "fetches"
    )


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item catalog from the stored page fetches and publish it as a new table."""
    items = build_catalog_items(read_for_parsing(spark, data_dir, "page_fetches"))
    return publish_snapshot(items, new_work_folder(spark, "catalog")).read()


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change history of each URL's title, artist and duration as a new table."""
    versions = build_page_versions(read_for_parsing(spark, data_dir, "page_fetches"))
    return publish_snapshot(versions, new_work_folder(spark, "page-history")).read()
