"""Map-side deduplication to reduce hot-key skew in stateful streaming operators."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pre_deduplicate(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, as a first pass before ``dropDuplicates``.

    Unlike in a batch job, Spark shuffles all duplicates in a stream without partial aggregation.
    This step is stateless, needs no shuffle, and sends only the key columns to Python.
    """

    @F.pandas_udf("boolean")
    def is_first_in_batch(key_columns: pd.DataFrame) -> pd.Series:
        return ~key_columns.duplicated()

    return stream.where(is_first_in_batch.asNondeterministic()(F.struct(*keys)))
