"""String expressions for post text, source tags and tracked terms."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from songwire.functions.evaluation import let

REPOST_PREFIX = "RT @"

_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"
_HASHTAG = rf"(?:\A|(?!{_WORD_CHARACTER})(?s:.))#({_WORD_CHARACTER}+)"


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return F.regexp_extract(text, r"\A[+-]?[0-9]+\z", 0).try_cast("int")


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of ASCII whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to use instead of long text in shuffles and streaming state."""
    return F.unhex(F.sha2(text, 256))


def extract_device_name(source: Column) -> Column:
    """Extract the app name from a source tag such as ``<a href="...">name</a>``.

    The name starts after the first ``">`` (or after the first character if absent) and ends before
    the first ``</a``. Returns null if the end tag is missing or precedes the start.
    """
    start = F.instr(source, '">') + 2
    end = F.instr(source, "</a")
    return F.when(end >= start, source.substr(start, end - start))


def hashtags(text: Column) -> Column:
    """Extract lowercased hashtags without the ``#`` prefix. A ``#`` inside a word is ignored."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_HASHTAG), 1), lambda tag: F.lower(tag)
    )


def slogan(text: Column) -> Column:
    """Normalize post text by lowercasing it, removing links and collapsing whitespace."""
    return normalize_whitespace(
        F.regexp_replace(F.lower(text), r"(?<!\S)https?://\S*", "")
    )


def extract_reposted_handle(text: Column) -> Column:
    """Return the handle from a leading ``RT @handle:``, or null if absent."""
    return F.nullif(F.regexp_extract(text, rf"\A{REPOST_PREFIX}(\w+):", 1), F.lit(""))


def find_mentioned_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the lowercase ``terms`` that are case-insensitive literal substrings of ``text``."""
    return let(
        F.lower(text),
        lambda lower_text: F.filter(string_array_literal(terms), lower_text.contains),
    )


def mentions_any(text: Column, terms: Sequence[str]) -> Column:
    """Return whether ``find_mentioned_terms`` would match, short-circuiting on the first hit."""
    return let(
        F.lower(text),
        lambda lower_text: F.exists(string_array_literal(terms), lower_text.contains),
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array constant that is a single plan node, even if empty or very large."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
