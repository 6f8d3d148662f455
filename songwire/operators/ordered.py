"""Running aggregates and as-of joins over groups that may be too large for one task.

A standard window sorts all rows for a key in a single task. Here the sorted rows are split into
blocks. A small window over the per-block aggregates computes each block's carry-in value, so the
blocks can be processed in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songwire.storage.scratch import checkpointed

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class Ordered:
    """Rows grouped by ``keys`` and ordered by ``order``, with a block id in ``_block``.

    ``ranges`` is the number of blocks, if they are of equal size and each should have its own task.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: SortOrder
    ranges: int | None = None

    @classmethod
    def in_ranges(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> "Ordered":
        """Range-partition ``df`` into equal-sized blocks, even with skewed keys or timestamps.

        Only rows that tie in ``order`` must share a block. ``df`` is read twice, to sample the
        range boundaries and to partition, so checkpoint it first if it is expensive to compute.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
        materialized = checkpointed(partitioned)
        return cls(
            materialized, keys, order, ranges=materialized.rdd.getNumPartitions()
        )

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder, block_id: Column
    ) -> "Ordered":
        """Use a caller-supplied ``block_id`` to avoid a shuffle. Blocks must be bounded in size,
        and their ids must be non-decreasing in the sort order."""
        return cls(df.withColumn("_block", block_id), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def stored(self) -> "Ordered":
        """Return a checkpointed copy, since each running aggregate reads its input twice."""
        return replace(self, blocked=checkpointed(self.blocked))

    def with_running(
        self,
        name: str,
        aggregate: Callable[[str], Column],
        value: Column,
        inclusive: bool = True,
    ) -> "Ordered":
        """Add ``name``, the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each key.

        If ``inclusive`` is false, the current row is excluded.
        """
        inputs = self.blocked.withColumns({"_value": value, "_is_input": F.lit(True)})
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in = (
            inputs.groupBy(*self.keys, "_block")
            .agg(aggregate("_value").alias("_value"), F.lit(False).alias("_is_input"))
            .withColumn("_value", aggregate("_value").over(preceding_blocks))
            .filter(F.col("_value").isNotNull())
        )
        within_block = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy("_is_input", *self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        combined = inputs.unionByName(carry_in, allowMissingColumns=True)
        if self.ranges:
            combined = combined.repartitionById(self.ranges, "_block")
        running = combined.withColumn(
            name, aggregate("_value").over(within_block)
        ).filter("_is_input")
        return replace(self, blocked=running.drop("_value", "_is_input"))

    def with_previous(self, *columns: str) -> "Ordered":
        """Add ``previous``, a struct with ``columns`` of the key's preceding row, or null.

        The sort order must be a list of plain columns, all ascending.
        """
        row = F.struct(*self.order, *columns)
        return self.with_running("previous", F.max, row, inclusive=False)


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_time: str,
    event_time: str,
    tiebreak: str,
    forward: bool = False,
) -> DataFrame:
    """Add ``event``, a struct of the key's last event at or before each row's time, or null.

    With ``forward``, match the first event at or after that time. Events with equal timestamps are
    ordered by ``tiebreak``. Rows and events are unioned into one timeline instead of joined
    pairwise, so the cost is linear in the number of rows and events per key.
    """
    payload_cols = [
        name for name in events.columns if name not in (key, event_time, tiebreak)
    ]
    event_struct = F.struct(event_time, tiebreak, *payload_cols)
    event_rows = events.select(
        key, F.col(event_time).alias(row_time), event_struct.alias("_mark")
    )
    combined = checkpointed(df.unionByName(event_rows, allowMissingColumns=True))

    is_left_row = F.col("_mark").isNull()
    time_order = F.desc(row_time) if forward else F.asc(row_time)
    # The hash does not affect the result. It lets rows with equal timestamps span partitions.
    order = [time_order, is_left_row, F.hash(*df.columns, f"_mark.{tiebreak}")]
    timeline = Ordered.in_ranges(combined, [key], order)
    joined = timeline.with_running("event", F.min if forward else F.max, F.col("_mark"))
    return joined.rows.filter(is_left_row).drop("_mark")
