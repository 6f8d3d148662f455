"""Helpers to increase parallelism for inputs with few splits.

Messages and pages compress by 10x or more, so a file that is too small for Spark to split can
still take one core many seconds to parse. Use both functions only on a scan or a micro-batch:
counting the partitions of a DataFrame whose plan contains a shuffle would execute that shuffle.
"""

from pyspark.sql import DataFrame


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether ``scan_df`` has fewer partitions than half the default parallelism."""
    return 2 * scan_df.rdd.getNumPartitions() < _get_default_parallelism(scan_df)


def repartition_if_few_splits(scan_df: DataFrame) -> DataFrame:
    """Repartition an input with few splits. Large inputs have enough and are not shuffled."""
    return (
        scan_df.repartition(_get_default_parallelism(scan_df))
        if has_few_splits(scan_df)
        else scan_df
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
