"""Build clean rows by enriching each message's typed fields with its linked page's metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.text import extract_device_name
from songwire.operators.lookup import join_lookup_table
from songwire.operators.messages import with_link, with_post_fields
from songwire.schemas import CLEAN_COLUMNS, PAGE_COLUMNS
from songwire.storage.scratch import Measured, checkpoint_with_metrics

# Fraction of messages sampled before a shuffle join to detect hot links (skewed join keys).
_HOT_LINK_SAMPLE_FRACTION = 0.02


def build_page_index(pages: DataFrame) -> Measured:
    """Checkpoint and measure parsed ``pages``, one per ``url``, for reuse across lookups."""
    return checkpoint_with_metrics(pages.select("url", *PAGE_COLUMNS))


def build_clean_rows(
    messages: DataFrame,
    text_col: str,
    page_index: Measured,
    host: str = DEFAULT_HOST,
    keep: Sequence[Column | str] = (),
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return exactly one row per message: the ``keep`` columns, then the sixteen clean columns.

    Notices and malformed messages also produce rows, with unreadable fields left blank. If there is
    no link or no match in ``page_index``, the page columns are null and the duration is 0.
    The columns in ``also`` are extracted in the same JSON parse and come last.
    """
    skew_sample = with_link(
        messages.sample(_HOT_LINK_SAMPLE_FRACTION, seed=0), text_col, host
    )
    return clean_linked_messages(
        with_link(messages, text_col, host),
        text_col,
        page_index,
        keep,
        skew_sample,
        also,
    )


def clean_linked_messages(
    messages: DataFrame,
    text_col: str,
    page_index: Measured,
    keep: Sequence[Column | str] = (),
    skew_sample: DataFrame | None = None,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``build_clean_rows``, but for messages that already have a ``url`` column."""
    parsed = with_post_fields(messages, text_col, also=also)
    posts = parsed.withColumn("device", extract_device_name(F.col("source")))
    enriched = join_lookup_table(
        posts, page_index.select("url", *PAGE_COLUMNS), ["url"], sample=skew_sample
    )
    return enriched.fillna({"duration": 0}).select(*keep, *CLEAN_COLUMNS, *(also or ()))
