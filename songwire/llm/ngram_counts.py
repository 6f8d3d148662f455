"""Compute the training-set count of every n-gram in every text, for any vocabulary or corpus size.

One row per n-gram would shuffle many times the corpus size. Instead, texts are stored in *blocks*
of about 600,000 tokens. Each block sends one packed request row to each *shard* of the hash space,
holding its distinct n-grams in that shard and their local counts. The shard sums the counts and
returns the totals in the same order. Each n-gram is shuffled at most once per block regardless of
its frequency, and nothing is broadcast.

N-grams are identified by 64-bit hashes. Even with 10^12 n-grams, only one in 10^7 has a collision.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songwire.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_sorted,
    previous,
    unpack,
    unpack_sorted,
)
from songwire.llm.staging import written
from songwire.llm.texts import LOWER_CASE_TABLE, Words, iter_chunks, sanitize_text

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = 0, 1
_BLOCK_SCHEMA = """
    doc_ids ARRAY<BIGINT>, trains ARRAY<BOOLEAN>, lengths BINARY, words BINARY, tokens BINARY,
    all_tokens BIGINT, train_tokens BIGINT, train_texts BIGINT"""
_COUNT_REQUEST_SCHEMA = "block BIGINT, shard BIGINT, grams BINARY, counts BINARY"
_COUNT_RESPONSE_SCHEMA = "block BIGINT, shard BIGINT, counts BINARY, seen BIGINT"


@dataclass(frozen=True)
class TrainingTotals:
    """Training-set totals. Each text ends with an end-of-text token, which counts as a word."""

    texts: int
    tokens: int
    words: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of texts with n-gram counts. For each order, ``grams`` holds the id of the n-gram
    ending at each token, and ``counts`` holds that n-gram's count across the training set.
    """

    doc_ids: pa.Array
    trains: np.ndarray
    offsets: np.ndarray
    grams: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CountedCorpus:
    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        order = self.order

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(_build_counted_block(order, block, responses))

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def count_ngrams(
    docs_df: DataFrame,
    order: int,
    block_bytes: int = 4 << 20,
    shard_tokens: int = 1_000_000,
) -> CountedCorpus:
    """Count n-grams up to ``order`` in documents (``doc_id``, ``text``) where ``trains`` is true.

    Tokens are whitespace-separated words with A-Z lower-cased. Blocks are materialized first so
    that a retried task produces identical count requests.
    """
    texts_df = docs_df.select("doc_id", sanitize_text("text").alias("text"), "trains")
    tokenized_df = texts_df.mapInArrow(
        partial(_build_blocks, block_bytes), _BLOCK_SCHEMA
    )
    blocks_df = written(
        tokenized_df.withColumn("block", F.monotonically_increasing_id())
    )
    sums_df = (
        blocks_df.groupBy().sum("all_tokens", "train_tokens", "train_texts").fillna(0)
    )
    all_tokens, train_tokens, train_texts = sums_df.first()
    shards = max(1, math.ceil(all_tokens / shard_tokens))
    response_dfs = [
        written(
            blocks_df.mapInArrow(
                partial(_build_count_requests, n, shards), _COUNT_REQUEST_SCHEMA
            )
            .groupBy("shard")
            .applyInArrow(_build_count_responses, _COUNT_RESPONSE_SCHEMA)
            .withColumn("n", F.lit(n))
        )
        for n in range(1, order + 1)
    ]
    vocab_sizes_df = response_dfs[0].groupBy("shard").agg(F.max("seen").alias("seen"))
    totals = TrainingTotals(
        train_texts, train_tokens, vocab_sizes_df.agg(F.sum("seen")).first()[0] or 0
    )
    return CountedCorpus(
        blocks_df, reduce(DataFrame.union, response_dfs), order, totals
    )


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, block_bytes):
        words = Words.of(chunk["text"], LOWER_CASE_TABLE)
        vocab = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.array([*map(xxhash.xxh64_intdigest, vocab), _END], "<u8")
        tokens = np.insert(words.ids, words.offsets[1:], len(vocab))
        # Assign small ids to frequent words so that they pack compactly.
        by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
        lengths = words.counts + 1
        is_train = chunk["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(chunk)], chunk["trains"]),
                "lengths": [pack(lengths)],
                "words": [hashes[by_frequency].tobytes()],
                "tokens": [pack(np.argsort(by_frequency)[tokens])],
                "all_tokens": [len(tokens)],
                "train_tokens": [lengths[is_train].sum()],
                "train_texts": [is_train.sum()],
            }
        )


def _get_block_layout(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training mask and token offsets for the texts in a block."""
    is_train = block["trains"][0].values.to_numpy(zero_copy_only=False)
    return is_train, lengths_to_offsets(unpack(block["lengths"][0].as_py()))


def _hash_ngrams(
    block: pa.RecordBatch | pa.Table, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram ending at each token, padding the start of each text."""
    word_hashes = np.frombuffer(block["words"][0].as_py(), "<u8")[
        unpack(block["tokens"][0].as_py())
    ]
    ngram_hashes = word_hashes
    for _ in range(n - 1):
        ngram_hashes = (
            _splitmix64(previous(ngram_hashes, offsets, _START)) ^ word_hashes
        )
    return ngram_hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _build_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one request per block and shard. Shards are contiguous hash ranges, so sorting the
    responses by shard restores hash order."""
    for batch in batches:
        for block in (batch[row : row + 1] for row in range(len(batch))):
            is_train, offsets = _get_block_layout(block)
            ngrams, ngram_ids = np.unique(
                _hash_ngrams(block, offsets, n), return_inverse=True
            )
            counts = np.bincount(
                ngram_ids[np.repeat(is_train, np.diff(offsets))], minlength=len(ngrams)
            )
            shard_ids, shard_starts = np.unique(
                (ngrams >> 32) * shards >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(shard_ids)),
                    "shard": shard_ids.astype(np.int64),
                    "grams": [
                        pack_sorted(part) for part in np.split(ngrams, shard_starts[1:])
                    ],
                    "counts": [
                        pack(part) for part in np.split(counts, shard_starts[1:])
                    ],
                }
            )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    requested_ngrams = [
        unpack_sorted(packed.as_py(), np.uint64) for packed in questions["grams"]
    ]
    split_points = np.cumsum([len(ngrams) for ngrams in requested_ngrams])[:-1]
    ngram_ids = np.unique(np.concatenate(requested_ngrams), return_inverse=True)[1]
    local_counts = np.concatenate(
        [unpack(packed.as_py()) for packed in questions["counts"]]
    )
    totals = np.bincount(ngram_ids, local_counts).astype(np.int64)
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": [
                pack(totals[part]) for part in np.split(ngram_ids, split_points)
            ],
            "seen": np.full(len(questions), np.count_nonzero(totals)),
        }
    )


def _build_counted_block(
    order: int, block: pa.Table, responses: pa.Table
) -> CountedBlock:
    is_train, offsets = _get_block_layout(block)
    sorted_rows = responses.sort_by("shard").select(["n", "counts"]).to_pylist()
    ngram_ids, counts = [], []
    for n in range(1, order + 1):
        totals = np.concatenate(
            [unpack(row["counts"]) for row in sorted_rows if row["n"] == n]
        )
        ngram_ids.append(
            np.unique(_hash_ngrams(block, offsets, n), return_inverse=True)[1]
        )
        counts.append(totals[ngram_ids[-1]])
    return CountedBlock(
        block["doc_ids"][0].values, is_train, offsets, ngram_ids, counts
    )
