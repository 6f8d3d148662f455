"""Extract titles and music metadata from fetched pages."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.functions.evaluation import with_computed_columns
from songwire.functions.markup import (
    attribute,
    decode_entities,
    extract_head_elements,
    extract_title,
)
from songwire.functions.text import normalize_whitespace, parse_strict_int
from songwire.functions.times import MINUTE_MS
from songwire.operators.lookup import prefilter_by_keys
from songwire.operators.ranking import max_row_per_key
from songwire.operators.splits import repartition_if_few_splits, has_few_splits
from songwire.schemas import PAGE_COLUMNS
from songwire.storage.scratch import Measured, checkpoint_with_metrics

# Maps each page column, except the title, to its HTML meta property.
META_PROPERTIES = {
    "song_title": "og:title",
    "artist": "twitter:audio:artist_name",
    "type": "og:type",
    "description": "og:description",
    "duration": "music:duration",
}
# Fetches are ordered by timestamp, with ties broken by id.
FETCH_ORDER = ("fetched_at", "fetch_id")
# Titles change, so pages whose links are still being shared are refetched at this age.
MAX_PAGE_AGE_SECONDS = 24 * 60 * 60

_INITIAL_BACKOFF_MS = MINUTE_MS


def is_successful_fetch() -> Column:
    """Check for HTTP 200 and a body. Error pages also have a body, so the status is required."""
    return F.col("http_status").eqNullSafe(200) & F.col("html").isNotNull()


def retry_backoff_ms(
    status: Column, failure_count: Column, max_backoff_ms: int
) -> Column:
    """Return the delay before retrying a URL after a failed fetch.

    Transient failures (no response, throttling or server errors) back off exponentially with
    ``failure_count``. Any other status, such as 404, gets the maximum backoff.
    """
    is_transient = status.isNull() | (status == 429) | (status >= 500)
    backoff_ms = F.when(
        is_transient, _INITIAL_BACKOFF_MS * F.pow(2.0, failure_count - 1)
    )
    return F.least(backoff_ms, F.lit(max_backoff_ms)).cast("bigint")


def extract_page_fields(fetches: DataFrame) -> DataFrame:
    """Return ``fetch_id``, ``url``, ``fetched_at`` and the six page columns per successful fetch.

    A missing title is empty, a missing property is null, and a missing or invalid duration is 0.
    If a property has multiple tags, the first is used.
    """
    pages = fetches.filter(is_successful_fetch())
    for name, expr in _build_parsing_steps().items():
        pages = pages.withColumn(name, expr)
    pages = with_computed_columns(pages, _build_page_columns())
    return pages.select("fetch_id", "url", "fetched_at", *PAGE_COLUMNS)


def newest_pages(fetches: DataFrame, links: Measured | None = None) -> DataFrame:
    """Apply ``extract_page_fields`` to the latest successful fetch per URL in a scan or batch.

    URLs are fetched repeatedly, and parsing a page costs ten times as much as reading it. A first
    pass therefore finds the latest fetches, and the rest are filtered out without shuffling the
    HTML. Small inputs skip this pass, as it is not worth the overhead. If ``links`` is given,
    fetches are also prefiltered to those URLs.
    """
    is_small = has_few_splits(fetches)
    fetches = repartition_if_few_splits(fetches)
    if links:
        fetches = prefilter_by_keys(fetches, links, "url")
    if is_small:
        return newest_per_link(extract_page_fields(fetches))
    latest_id = F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("fetch_id")
    latest_fetch_ids = checkpoint_with_metrics(
        fetches.filter(is_successful_fetch()).groupBy("url").agg(latest_id).drop("url")
    )
    return newest_per_link(
        extract_page_fields(prefilter_by_keys(fetches, latest_fetch_ids, "fetch_id"))
    )


def get_pages_for_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``newest_pages``, prefiltered to each ``url`` in ``links`` to avoid needless parsing.

    The result may include other URLs.
    """
    return newest_pages(
        fetches, checkpoint_with_metrics(links.select("url").distinct())
    )


def newest_per_link(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each URL."""
    return max_row_per_key(pages, ["url"], FETCH_ORDER)


@cache
def _build_parsing_steps() -> Mapping[str, Column]:
    """Build the steps that parse ``html`` into ``texts``, the decoded title and meta contents.

    Each step is evaluated once.
    """

    def extract_meta_content(name: str) -> Column:
        tags = F.filter("elements", lambda _, index: F.col("properties")[index] == name)
        return attribute(F.get(tags, 0), "content")

    raw_properties = F.transform(
        "elements", lambda element: attribute(element, "property")
    )
    texts = F.array(
        extract_title(F.col("elements")),
        *map(extract_meta_content, META_PROPERTIES.values())
    )
    return {
        "elements": extract_head_elements(F.col("html")),
        "properties": F.transform(
            raw_properties, lambda name: F.lower(decode_entities(name))
        ),
        "texts": F.transform(texts, decode_entities),
    }


@cache
def _build_page_columns() -> Mapping[str, Column]:
    names = ["main_title", *META_PROPERTIES]
    columns = {name: F.col("texts")[index] for index, name in enumerate(names)}
    title = F.replace(columns["main_title"], F.lit("\N{NO-BREAK SPACE}"), F.lit(" "))
    return columns | {
        "main_title": F.coalesce(normalize_whitespace(title), F.lit("")),
        "duration": F.coalesce(parse_strict_int(columns["duration"]), F.lit(0)),
    }
