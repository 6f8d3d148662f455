"""Parse raw message text into typed post fields."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.functions.documents import (
    count_at,
    has_key,
    is_object,
    string_at,
    with_json_fields,
)
from songwire.functions.evaluation import with_computed_columns
from songwire.functions.links import DEFAULT_HOST, shared_link
from songwire.schemas import RECORD_ID

# Maps each post column to its JSON key and extractor, in parse order.
POST_FIELDS = {
    "tweet_id": ("id_str", string_at),
    "language": ("lang", string_at),
    "text_status": ("text", string_at),
    "timestamp_ms": ("timestamp_ms", string_at),
    "source": ("source", string_at),
    "user": ("user.screen_name", string_at),
    "user_id": ("user.id_str", string_at),
    "follower": ("user.followers_count", count_at),
    "location": ("user.location", string_at),
}
NOTICE_KEYS = ("delete", "limit", "warning")


def with_post_fields(
    messages: DataFrame,
    text_col: str,
    *,
    through: str = "location",
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the ``POST_FIELDS`` columns, parsed from the JSON in ``text_col``.

    Fields are validated in order: the first missing, null or wrongly typed field and all later ones
    are null, except the follower count, which defaults to 0. No rows are dropped.

    Args:
        through: The last field to extract. Each field costs about a tenth of the parse time.
        also: Extra columns to extract in the same parse, unaffected by field validation.
    """
    field_names = list(POST_FIELDS)
    selected_names = field_names[: field_names.index(through) + 1]
    field_exprs = {name: typed_fields()[name] for name in selected_names}
    parsed = with_json_fields(messages, text_col, {**field_exprs, **(also or {})})
    return parsed.withColumns(
        {name: _build_validated_fields()[name] for name in selected_names}
    )


def with_link(
    messages: DataFrame, text_col: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Add ``url``, the music link extracted from ``text_col``."""
    return with_computed_columns(messages, {"url": shared_link(text_col, host)})


def with_rejection_reason(messages: DataFrame, text_col: str) -> DataFrame:
    """Add ``reason``, why a message parses to a fully or partly blank row; null for a valid post.

    The value is 'empty', 'malformed', 'notice' or the key of the first invalid field. Many authors
    have no location, so that field is never reported.
    """
    reasons = {
        name: F.lit(key) for name, (key, _) in POST_FIELDS.items() if name != "location"
    }
    reasons["tweet_id"] = (
        F.when(F.col(text_col).isNull() | (F.col(text_col) == ""), "empty")
        .when(~is_object("$"), "malformed")
        .when(has_key("$.id_str"), reasons["tweet_id"])
        .when(F.greatest(*(has_key(f"$.{key}") for key in NOTICE_KEYS)), "notice")
        .otherwise(reasons["tweet_id"])
    )
    reasons["user"] = F.when(is_object("$.user"), reasons["user"]).otherwise("user")
    reason = F.coalesce(
        *(F.when(typed_fields()[name].isNull(), reasons[name]) for name in reasons)
    )
    return with_json_fields(messages, text_col, {"reason": reason})


def get_linked_records(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return the record id, arrival time and URL of each topic record that contains a link."""
    linked = with_link(records, "record_value", host).filter(F.col("url").isNotNull())
    return linked.select(*RECORD_ID, "arrived_at", "url")


@cache
def typed_fields() -> Mapping[str, Column]:
    """Return field expressions for ``with_json_fields``, each null only if that field is invalid."""
    return {name: extract(f"$.{key}") for name, (key, extract) in POST_FIELDS.items()}


@cache
def _build_validated_fields() -> Mapping[str, Column]:
    validated, all_previous_valid = {}, F.lit(True)
    for name in POST_FIELDS:
        validated[name] = F.when(all_previous_valid, F.col(name))
        all_previous_valid &= F.col(name).isNotNull()
    return validated | {"follower": F.coalesce(validated["follower"], F.lit(0))}
