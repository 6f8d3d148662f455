"""Helpers that ensure an expensive expression is evaluated only once per row."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` so that downstream filters and joins reuse them instead of recomputing them.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would re-parse
    a message for every predicate on its fields. Generator expressions are never inlined, so the
    columns are produced by a single-row generator. Filters on other columns are still pushed down
    to the scan.
    """
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(record)))
