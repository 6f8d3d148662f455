"""Jobs that extract page metadata and enrich messages with it."""

from pyspark.sql import DataFrame, SparkSession

from songwire.functions.links import DEFAULT_HOST
from songwire.operators.enrichment import build_clean_rows, build_page_index
from songwire.operators.lookup import join_lookup_table, prefilter_by_keys
from songwire.operators.messages import get_linked_records
from songwire.operators.ordered import join_as_of
from songwire.operators.pages import (
    FETCH_ORDER,
    is_successful_fetch,
    newest_pages,
    extract_page_fields,
)
from songwire.operators.splits import repartition_if_few_splits
from songwire.schemas import PAGE_COLUMNS, RECORD_ID
from songwire.settings import get_service_host
from songwire.sources.tables import read_for_parsing, read_table
from songwire.storage.scratch import checkpointed, checkpoint_with_metrics


def join_pages_as_of_arrival(
    records: DataFrame, fetches: DataFrame, host: str = DEFAULT_HOST
) -> DataFrame:
    """Join each distinct linked record to the latest version of its page as of its arrival time.

    Later fetches never change a row, so replaying old records reproduces the original result.
    The as-of join carries fetch IDs rather than HTML, and only the matched fetches are parsed.
    """
    joined = join_as_of(
        get_linked_records(records, host).distinct(),
        fetches.filter(is_successful_fetch()).select("url", *FETCH_ORDER),
        key="url",
        row_time="arrived_at",
        event_time="fetched_at",
        tiebreak="fetch_id",
    )
    records_with_fetch_id = checkpointed(
        joined.select(*RECORD_ID, "url", "event.fetch_id")
    )
    fetch_ids = checkpoint_with_metrics(
        records_with_fetch_id.select("fetch_id").distinct()
    )
    pages = extract_page_fields(
        prefilter_by_keys(repartition_if_few_splits(fetches), fetch_ids, "fetch_id")
    )
    enriched = join_lookup_table(
        records_with_fetch_id,
        checkpoint_with_metrics(pages.select("fetch_id", *PAGE_COLUMNS)),
        ["fetch_id"],
    )
    return enriched.select(*records_with_fetch_id.columns, *PAGE_COLUMNS).fillna(
        {"duration": 0}
    )


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and the five music properties from every successfully fetched page."""
    return extract_page_fields(read_for_parsing(spark, data_dir, "page_fetches")).drop(
        "fetched_at"
    )


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed 16-column row per topic row, enriched with the latest page for its link."""
    page_index = build_page_index(
        newest_pages(read_table(spark, data_dir, "page_fetches"))
    )
    records = read_for_parsing(spark, data_dir, "topic_records")
    return build_clean_rows(
        records, "record_value", page_index, get_service_host(spark)
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic's linked records with page metadata as of their arrival time."""
    return join_pages_as_of_arrival(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "page_fetches"),
        get_service_host(spark),
    )
