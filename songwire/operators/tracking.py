"""Keyword filtering that determines which feed messages are forwarded."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.functions.text import mentions_any


def normalize_terms(terms: Iterable[str | None]) -> list[str]:
    """Trim spaces from, lowercase, deduplicate and sort the terms, dropping null or blank ones."""
    return sorted({term.strip(" ").lower() for term in terms if term} - {""})


def collect_track_terms(track_terms: DataFrame) -> list[str]:
    """Collect the normalized terms to the driver. The table is hand-maintained and stays small."""
    distinct_terms = track_terms.select(
        F.lower(F.trim("term")).alias("term")
    ).distinct()
    return sorted(row.term for row in distinct_terms.collect() if row.term)


def is_tracked(text: Column, terms: Iterable[str | None]) -> Column:
    """Return a predicate for raw text that mentions any of the terms. Null text never matches."""
    return mentions_any(text, normalize_terms(terms))
