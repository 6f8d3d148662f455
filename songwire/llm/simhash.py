"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.arrays import ranges
from songwire.llm.popcount_join import hamming_components
from songwire.llm.staging import written
from songwire.llm.texts import (
    LOWER_CASE_TABLE,
    apply_text_udf,
    split_words,
    to_byte_buffers,
)
from songwire.operators.lookup import join_lookup_table
from songwire.storage.scratch import checkpoint_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a long: the bits set in over half of the text's XXH64 shingle hashes.

    Shingles are n-grams of whitespace-separated words, ASCII-lowercased and joined by a space. A
    text shorter than ``shingle_words`` is one shingle, and a text without words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), text, "BIGINT")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts, LOWER_CASE_TABLE)
    joined_words = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    joined_bytes = to_byte_buffers(joined_words)[0].tobytes()
    word_starts = to_byte_buffers(words)[1] + np.arange(len(words) + 1)
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    first_word_indices = ranges(offsets[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = word_starts[first_word_indices]
    stops = word_starts[first_word_indices + widths[text_indices]] - 1

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = np.zeros((len(texts), 8, 8))
    hash_fn = xxhash.xxh64_intdigest
    for batch_start in range(0, len(first_word_indices), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), stops[batch_slice].tolist())
        hashes = np.array(
            [hash_fn(joined_bytes[start:stop], _SEED) for start, stop in spans], "<u8"
        )
        batch_bit_counts = bit_counts[
            text_indices[batch_start] : text_indices[batch_slice][-1] + 1
        ]
        bin_offsets = 256 * (text_indices[batch_slice] - text_indices[batch_start])
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(batch_bit_counts)
            )
            batch_bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id), ``kept`` and
    ``row_key`` for each input row. Equal fingerprints form one node, so duplicates add no join cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. The minimum id is
    ``kept``, with nulls ordered last. Ties between different texts with that id are broken by text
    hash, and rows with the same id and text get the same result. Texts are hashed in full
    regardless of length, and empty input returns an empty result.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = written(
        corpus.documents(docs).select("doc_id", fingerprint_col, corpus.row_key())
    )
    component_lookup = hamming_components(fingerprints, max_distance).filter(
        "component != fingerprint"
    )
    members = join_lookup_table(
        fingerprints, checkpoint_with_metrics(component_lookup), ["fingerprint"]
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    min_row_key = F.min(F.struct(F.isnull("doc_id"), "row_key"))["row_key"]
    components = members.groupBy("component").agg(
        min_row_key.alias("first"), F.count("*").alias("n")
    )
    canonical_key = F.coalesce("first", "row_key")
    return join_lookup_table(
        members,
        checkpoint_with_metrics(components.filter("n > 1").drop("n")),
        ["component"],
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
    )
