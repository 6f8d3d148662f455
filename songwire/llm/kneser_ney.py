"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as sharded tables.

The model is stored so that a text's log probability is a simple sum over its n-grams (Heafield,
Koehn and Lavie, 2012). An observed n-gram's weight is its gain over backing off, plus its back-off
weight as the context of the next token. Unseen n-grams have zero weight. Scoring therefore takes a
single join between the texts' n-grams and the model.

Each n-gram is packed into one integer, using ``bits`` bits per token, with the last token in the
most significant position.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm.arrays import (
    owners,
    pack,
    pack_sorted,
    previous,
    find_run_offsets,
    unpack,
    unpack_sorted,
)
from songwire.llm.staging import temporary_tables, written
from songwire.llm.texts import iter_chunks, sanitize_text
from songwire.llm.vocabulary import (
    END,
    START,
    Vocabulary,
    is_shape_token,
    build_vocabulary,
)

# Log10 weights are stored as integer multiples of this value so that sums are order-independent.
_LOG_PROB_QUANTUM = 1e-5
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MIN_SHARDS = 16
_NGRAMS_PER_SHARD = 500_000
_TEXT_BYTES_PER_TASK = 32 * 1024 * 1024

FramesByOrder = Mapping[int, DataFrame]


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes a model's n-grams as bit-packed integers."""

    vocabulary: Vocabulary
    order: int

    @property
    def bits(self) -> int:
        return (self.vocabulary.size - 1).bit_length()

    def of(
        self, texts: pa.Array, learning: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-gram ending at each token, and the per-text offsets."""
        tokens, offsets = self.vocabulary.tokens(texts, learning)
        ngram_ids = tokens
        for _ in range(self.order - 1):
            tokens = previous(tokens, offsets, START)
            ngram_ids = ngram_ids << self.bits | tokens
        return ngram_ids, offsets


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``unigrams`` holds per-token weights and ``table`` holds higher-order weights,
    with one packed row per shard and order. N-grams are sharded by their last two tokens.
    """

    grams: NgramEncoder
    unigrams: np.ndarray
    table: DataFrame
    shards: int

    def log_probabilities(self, texts: DataFrame, text_bytes: int) -> DataFrame:
        """Score ``text`` and return the total ``n_tokens``, ``n_shapes`` (shape tokens) and
        ``log10_probability`` for each long-typed ``key``.

        Each chunk of texts emits one packed row of postings (n-grams and their source texts) per
        shard, and each shard returns a partial sum per text. The join is salted by ``lane``: the
        model is replicated in proportion to ``text_bytes``, the total size of the texts, and each
        input partition uses one replica. Task size therefore stays bounded as the corpus grows,
        even if a single n-gram dominates it.
        """
        num_replicas = max(
            1, math.ceil(text_bytes / (self.shards * _TEXT_BYTES_PER_TASK))
        )
        postings = texts.select("key", sanitize_text("text").alias("text")).mapInArrow(
            partial(_build_postings, self.grams, self.shards),
            "shard LONG, keys BINARY, grams BINARY, owners BINARY",
        )
        salted_postings = postings.withColumn(
            "lane", F.spark_partition_id() % num_replicas
        )
        replicated_model = self.table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        grams, unigrams = self.grams, self.unigrams

        def score_shard(postings: pa.Table, shard: pa.Table) -> pa.Table:
            return _compute_partial_sums(grams, unigrams, postings, shard)

        return (
            salted_postings.groupBy("shard", "lane")
            .cogroup(replicated_model.groupBy("shard", "lane"))
            .applyInArrow(
                score_shard, "key LONG, tokens LONG, shapes LONG, weight LONG"
            )
            .groupBy("key")
            .agg(
                F.sum("tokens").alias("n_tokens"),
                F.sum("shapes").alias("n_shapes"),
                (F.sum("weight") * _LOG_PROB_QUANTUM).alias("log10_probability"),
            )
        )


def fit_kneser_ney(
    training_docs: DataFrame, order: int = 3, vocabulary_size: int = 1 << 15
) -> KneserNeyModel:
    """Fit a model on all of ``training_docs.text``. Only unigrams are collected to the driver."""
    if order < 2 or order * (vocabulary_size - 1).bit_length() > 63:
        raise ValueError(
            "the order must be 2 or more, and an n-gram must fit into 63 bits"
        )
    texts = training_docs.select(sanitize_text("text").alias("text"))
    grams = NgramEncoder(build_vocabulary(texts, vocabulary_size), order)
    with temporary_tables(texts.sparkSession) as materialize:
        partial_counts = texts.mapInArrow(
            partial(_count_batch_ngrams, grams), "gram LONG, count LONG"
        )
        counts = {
            order: materialize(
                partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
            )
        }
        for n in range(order - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding tokens.
            suffixes = counts[n + 1].select(
                F.shiftright("gram", grams.bits).alias("gram")
            )
            counts[n] = materialize(suffixes.groupBy("gram").count())
        probs, contexts = {}, {}
        for n in range(1, order + 1):
            discount_values = discounts(counts[n])
            rows = counts[n].withColumn(
                "context", F.col("gram") % (1 << grams.bits * (n - 1))
            )
            # Materialise first: Spark only splits skewed join keys when it shuffles both sides.
            contexts[n] = materialize(_aggregate_contexts(rows, discount_values))
            rows = _with_lower_order_probability(
                grams, rows.join(contexts[n], "context"), probs.get(n - 1)
            )
            probs[n] = materialize(_interpolate_probabilities(rows, discount_values))
        num_ngrams = sum(probs[n].count() for n in range(2, order + 1))
        shards = max(_MIN_SHARDS, math.ceil(num_ngrams / _NGRAMS_PER_SHARD))
        table = written(_build_sharded_weights(grams, probs, contexts, shards))
        return KneserNeyModel(
            grams, _compute_unigram_weights(grams, probs[1], contexts), table, shards
        )


def discounts(counts: DataFrame) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts-of-counts for 1 to 4."""
    n = counts.agg(
        *(F.count_if(F.col("count") == count) for count in range(1, 5))
    ).first()
    if not all(n):
        return _FALLBACK_DISCOUNTS
    ratio = n[0] / (n[0] + 2 * n[1])
    estimated = tuple(k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else _FALLBACK_DISCOUNTS


def _count_batch_ngrams(
    grams: NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngram_ids, counts = np.unique(
            grams.of(chunk["text"], learning=True)[0], return_counts=True
        )
        yield pa.record_batch({"gram": ngram_ids, "count": counts})


def _aggregate_contexts(
    counts: DataFrame, discount_values: Sequence[float]
) -> DataFrame:
    """Compute the ``total`` count and ``backoff`` weight (discounted share) of each ``context``."""
    discounted_mass = sum(
        d * F.count_if(F.least("count", F.lit(3)) == k)
        for k, d in enumerate(discount_values, 1)
    )
    total = F.sum("count")
    return counts.groupBy("context").agg(
        total.alias("total"), (discounted_mass / total).alias("backoff")
    )


def _with_lower_order_probability(
    grams: NgramEncoder, rows: DataFrame, lower_order: DataFrame | None
) -> DataFrame:
    """Add ``p_shorter``, the probability of each n-gram's suffix (uniform for unigrams)."""
    if lower_order is None:
        return rows.withColumn("p_shorter", F.lit(1 / (grams.vocabulary.size - 1)))
    suffixes = lower_order.selectExpr("gram AS suffix", "p AS p_shorter")
    return rows.join(suffixes, F.shiftright("gram", grams.bits) == F.col("suffix"))


def _interpolate_probabilities(
    rows: DataFrame, discount_values: Sequence[float]
) -> DataFrame:
    """Compute each n-gram's probability ``p`` and its log10 ``gain`` over backing off."""
    discount = F.element_at(
        F.lit(list(discount_values)), F.least("count", F.lit(3)).cast("int")
    )
    backoff_prob = F.col("backoff") * F.col("p_shorter")
    p = (F.col("count") - discount) / F.col("total") + backoff_prob
    return rows.select("gram", p.alias("p"), F.log10(p / backoff_prob).alias("gain"))


def _compute_unigram_weights(
    grams: NgramEncoder, unigrams: DataFrame, contexts: FramesByOrder
) -> np.ndarray:
    def get_padding_backoff(n: int) -> float:
        row = contexts[n].where(F.col("context") == START).first()
        return row.backoff if row else 1.0

    unigram_probs = unigrams.toArrow()
    bigram_contexts = contexts[2].toArrow()
    p = np.full(
        grams.vocabulary.size, get_padding_backoff(1) / (grams.vocabulary.size - 1)
    )
    p[unigram_probs["gram"].to_numpy()] = unigram_probs["p"].to_numpy()
    p[bigram_contexts["context"].to_numpy()] *= bigram_contexts["backoff"].to_numpy()
    # Every text starts in padding-only contexts. Apply their back-offs to its single end token.
    p[END] *= math.prod(get_padding_backoff(n) for n in range(2, grams.order + 1))
    return np.rint(np.log10(p) / _LOG_PROB_QUANTUM).astype(np.int64)


def _hash_to_shard(
    suffix_bigram: np.ndarray | Column, shards: int
) -> np.ndarray | Column:
    """Assign a shard using a multiplicative hash that is identical in NumPy and Spark."""
    return suffix_bigram % 2147483647 * 48271 % 2147483647 % shards


def _build_sharded_weights(
    grams: NgramEncoder, probs: FramesByOrder, contexts: FramesByOrder, shards: int
) -> DataFrame:
    parts = []
    for n in range(2, grams.order + 1):
        weights = probs[n].selectExpr("gram", "gain AS weight")
        if n < grams.order:
            backoffs = contexts[n + 1].where(F.col("context") != START)
            weights = weights.union(backoffs.select("context", F.log10("backoff")))
        shard = _hash_to_shard(F.shiftright("gram", grams.bits * (n - 2)), shards)
        parts.append(weights.withColumns({"shard": shard, "n": F.lit(n)}))
    by_shard = reduce(DataFrame.union, parts).groupBy("shard", "n")
    return by_shard.applyInArrow(
        _pack_weights, "shard LONG, n INT, grams BINARY, weights BINARY"
    )


def _pack_weights(rows: pa.Table) -> pa.Table:
    ngram_ids, inverse = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    weights = np.bincount(
        inverse, np.rint(rows["weight"].to_numpy() / _LOG_PROB_QUANTUM)
    ).astype("<i4")
    packed = {"grams": [pack_sorted(ngram_ids)], "weights": [weights.tobytes()]}
    return pa.table({"shard": rows["shard"][:1], "n": rows["n"][:1], **packed})


def _build_postings(
    grams: NgramEncoder, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngram_ids, offsets = grams.of(chunk["text"])
        shard = _hash_to_shard(ngram_ids >> grams.bits * (grams.order - 2), shards)
        sort_indices = np.lexsort((ngram_ids, shard.astype(np.min_scalar_type(shards))))
        shard_offsets = find_run_offsets(shard[sort_indices])
        indices_by_shard, text_indices = np.split(
            sort_indices, shard_offsets[1:-1]
        ), owners(offsets)
        yield pa.record_batch(
            {
                "shard": shard[sort_indices[shard_offsets[:-1]]],
                "keys": [pack(chunk["key"].to_numpy().view(np.uint64))]
                * len(indices_by_shard),
                "grams": [
                    pack_sorted(ngram_ids[indices]) for indices in indices_by_shard
                ],
                "owners": [pack(text_indices[indices]) for indices in indices_by_shard],
            }
        )


def _compute_partial_sums(
    grams: NgramEncoder, unigrams: np.ndarray, postings: pa.Table, shard: pa.Table
) -> pa.Table:
    # A lookup miss returns index -1, which selects the zero weight appended here.
    lookup_tables = [
        (row["n"], pd.Index(unpack_sorted(row["grams"])), row["weights"] + bytes(4))
        for row in shard.to_pylist()
    ]
    sums = [np.zeros((4, 0), np.int64)]
    for packed_keys, packed_ngrams, packed_indices in zip(
        postings["keys"], postings["grams"], postings["owners"]
    ):
        ngram_ids = unpack_sorted(packed_ngrams.as_py())
        text_indices = unpack(packed_indices.as_py())
        last_tokens = ngram_ids >> grams.bits * (grams.order - 1)
        weights = unigrams[last_tokens]
        for n, ngram_index, weight_bytes in lookup_tables:
            suffixes = ngram_ids >> grams.bits * (grams.order - n)
            weights += np.frombuffer(weight_bytes, "<i4")[
                ngram_index.get_indexer(suffixes)
            ]
        token_counts = np.bincount(text_indices)
        weight_sums = np.bincount(text_indices, weights).astype(np.int64)
        shape_counts = np.bincount(
            text_indices[is_shape_token(last_tokens)], minlength=len(token_counts)
        )
        non_empty = np.flatnonzero(token_counts)
        columns = unpack(packed_keys.as_py()), token_counts, shape_counts, weight_sums
        sums.append(np.stack([column[non_empty] for column in columns]))
    return pa.table(list(np.hstack(sums)), ["key", "tokens", "shapes", "weight"])
