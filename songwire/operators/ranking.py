"""Top-row selection and ranking that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songwire.operators.ordered import SortOrder, Ordered


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing by ``order_by`` and then the remaining columns.

    Nulls sort lowest and strings compare by code point. Partial aggregation means that each task
    shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``position`` column.

    Spark applies the limit in every task before the shuffle, so no task receives a whole large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_rank(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each group. ``order_by`` must not produce ties.

    Rows are first split into equal-sized ranges, so a large group is spread across many tasks.
    """
    return (
        Ordered.in_ranges(df, keys, order_by).with_running("rank", F.sum, F.lit(1)).rows
    )
