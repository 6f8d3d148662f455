"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, so each group has the corpus's length distribution, and groups are packed in parallel.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.arrays import lengths_to_offsets, owners
from songwire.llm.bpe import ENCODING_CHUNK_BYTES, Tokenizer, flatten_ids, serialize_ids
from songwire.llm.staging import written
from songwire.llm.texts import iter_chunks, sanitize_text

_GROUP_SHIFT = 32


def tokenize_and_split(
    docs_df: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit). A null
    or empty text yields one piece containing only ``end_id``. Null ids and duplicate rows are kept.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = flatten_ids(tokenizer.encode_chunk(chunk["text"]))
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = owners(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": serialize_ids(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts_df = corpus.documents(docs_df).withColumn("text", sanitize_text("text"))
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


def place(pieces_df: DataFrame, capacity: int, group_pieces: int = 16_384) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece of ``length`` at most ``capacity``.

    Packing uses only the lengths. All other columns are materialized and joined back, so drop
    ``ids`` first if only the assignments are needed. Every row, including duplicates, is assigned
    once, and empty input produces an empty result. Pieces are packed longest first, with ties
    broken by storage order. Grouping adds about one sequence per ``group_pieces`` pieces.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    # Materialized row ids spread duplicate rows across groups and keep task retries deterministic.
    row_id = F.monotonically_increasing_id().alias("number")
    staged_df = written(pieces_df.select(row_id, "length", F.struct("*").alias("row")))
    num_groups = max(1, math.ceil(staged_df.count() / group_pieces))
    num_partitions = min(
        num_groups, int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    longest_first = F.desc("length"), "number"
    group_window = (
        Window.partitionBy("group")
        .orderBy(*longest_first)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sorted_df = (
        staged_df.drop("row")
        .withColumn("group", F.pmod(F.xxhash64("number"), num_groups).cast("int"))
        .repartitionById(num_partitions, "group")
        .withColumn("total", F.sum("length").over(group_window))
        .sortWithinPartitions("group", *longest_first)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            columns = (batch[name].to_pylist() for name in ("group", "total", "length"))
            for group, total, length in zip(*columns):
                if group != current_group:
                    current_group = group
                    packer = SumOfSquaresPacker(capacity, total)
                sequence, offset = packer.add(length)
                sequence_ids.append(group << _GROUP_SHIFT | sequence)
                offsets.append(offset)
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    assignments_df = sorted_df.mapInArrow(
        pack_partition, "number LONG, sequence_id LONG, offset LONG"
    )
    return staged_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class SumOfSquaresPacker:
    """Sum-of-squares bin packing (Csirik et al., 2006) for one group of ``total`` tokens.

    A sequence's gap is its remaining capacity. Each piece is placed to minimise the sum of squared
    sequence counts per gap size, which keeps every gap size available. The standard algorithm opens
    sequences just to diversify gaps, wasting 40% on equal-length pieces. This variant considers a
    new sequence only until the lower bound of ``ceil(total / capacity)`` is reached; after that it
    opens one only when a piece fits in no existing sequence.
    """

    def __init__(self, capacity: int, total: int):
        self._capacity = capacity
        self._needed = math.ceil(total / capacity)
        self._opened = 0
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)

    def add(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and its offset within that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"cannot place {length} tokens in a sequence of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the lowest-cost gap, the smallest on ties. Full capacity means a new sequence."""
        counts = self._counts
        gaps = np.flatnonzero(counts[length:] > 0) + length
        if self._opened < self._needed or not len(gaps):
            gaps = np.append(gaps, self._capacity)
        old_gap_delta = (1 - 2 * counts[gaps]) * (gaps < self._capacity)
        new_gap_delta = (1 + 2 * counts[gaps - length]) * (gaps > length)
        return int(gaps[np.argmin(old_gap_delta + new_gap_delta)])
