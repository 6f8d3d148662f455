"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from songwire.storage.scratch import Measured, checkpoint_with_metrics

_SALT_BUCKETS_PER_PARTITION = 4
_BITMAP_WORDS = 1 << 20


def join_lookup_table(
    rows: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` table that has at most one row per key.

    If its measured size is small enough, the table is broadcast and ``rows`` are not shuffled.
    Otherwise a shuffle join is used with the hot keys salted. Detecting them takes an extra pass
    over the keys of ``rows``, or of a cheaper ``sample``, which affects only partition balance and
    never the result. ``how`` is 'left', 'inner', 'semi' or 'anti'.
    """
    if lookup.fits_broadcast:
        return rows.join(lookup.hinted(), list(keys), how)
    salter = KeySalter(rows if sample is None else sample, keys)
    return (
        salter.spread(rows)
        .join(salter.replicate(lookup.frame), salter.keys, how)
        .drop(KeySalter.COLUMN)
    )


def prefilter_by_keys(
    rows: DataFrame, filter_keys: Measured, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in ``filter_keys``, without shuffling them.

    A key set too large to broadcast is hashed into a fixed-size bitmap, so false positives are
    possible. With ``how='anti'``, the result is the exact complement.
    """
    if filter_keys.fits_broadcast:
        return rows.join(filter_keys.hinted(), key, how)
    word_index = F.pmod(F.xxhash64(key), _BITMAP_WORDS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), 64)
    )
    bitmap = F.broadcast(
        filter_keys.frame.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, how)


class KeySalter:
    """Splits each join key into salt buckets in proportion to its row count; most keys get one."""

    COLUMN = "_slice"

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._plain_keys = list(keys)
        self.keys = [*keys, self.COLUMN]
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._most_slices = _SALT_BUCKETS_PER_PARTITION * n_partitions
        key_counts = checkpoint_with_metrics(
            rows.groupBy(*keys).count(), total=F.sum("count")
        )
        rows_per_bucket = (key_counts.metrics["total"] or 0) // self._most_slices + 1
        n_buckets = F.ceil(F.col("count") / rows_per_bucket).alias("_slices")
        # Safe to broadcast: a hot key holds over 1 / _most_slices of the rows, so there are fewer
        # than _most_slices hot keys regardless of data size.
        hot_keys = key_counts.frame.filter(F.col("count") > rows_per_bucket)
        self._hot = F.broadcast(hot_keys.select(*keys, n_buckets))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt bucket for its key. Null keys never match, so any bucket works."""
        has_null = F.array_contains(F.array(*map(F.isnull, self._plain_keys)), True)
        n_buckets = F.when(has_null, self._most_slices).otherwise(
            F.coalesce("_slices", F.lit(1))
        )
        # The hash spreads rows within an input partition, and the partition id spreads duplicate
        # rows. Unlike a random salt, both are deterministic across task retries.
        row_hash = F.hash(
            *self._plain_keys, *_get_deterministic_columns(rows.schema)
        ).cast("bigint")
        return (
            rows.join(self._hot, self._plain_keys, "left")
            .withColumn(
                self.COLUMN, F.pmod(row_hash + F.spark_partition_id(), n_buckets)
            )
            .drop("_slices")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to every salt bucket of its key."""
        with_bucket_counts = lookup.join(self._hot, self._plain_keys, "left")
        bucket_ids = F.explode(
            F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)
        )
        return with_bucket_counts.withColumn(self.COLUMN, bucket_ids).drop("_slices")


def _get_deterministic_columns(schema: StructType) -> list[str]:
    """Return quoted names of simple-typed columns, excluding floats, whose sums can vary by run."""
    exact_types = IntegralType | StringType | BinaryType | TimestampType | DateType
    return [
        f"`{field.name}`" for field in schema if isinstance(field.dataType, exact_types)
    ]
