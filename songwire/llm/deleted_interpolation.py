"""Language-model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of
each order. Their reliability depends on the context count, so the mixture weights are tied by
*bucket*: the length of the longest observed context and the log2 magnitude of its count.

The weights are fitted by expectation-maximisation on leave-one-out counts. Each training text is
subtracted from the counts and predicted from the rest, so no separate tuning set is needed.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.arrays import owners, previous, segment_sums
from songwire.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    TrainingTotals,
    count_ngrams,
)
from songwire.llm.staging import written

MAX_ORDER = 5

_NUM_COUNT_BUCKETS = 64
# Held-out tokens are grouped by their estimates, each quantised to one byte in log2 steps of 0.5.
_STEPS_PER_OCTAVE = 2
_ZERO_STEP = 255


def score_texts(
    docs: DataFrame, is_training: Column, order: int = 3, **size_options: int
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Returns one row per input row with ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and two log10 probabilities: ``score`` and ``unigram_score``, an
    add-one smoothed unigram baseline. N-grams are not pruned and the vocabulary is not capped.
    ``size_options`` are passed to ``count_ngrams``; larger values use more executor memory but
    shuffle less data.

    Null or empty text consists of just the end token. A null ``is_training`` is treated as false.
    Null ids are passed through, and duplicate rows are trained on and scored like any others. With
    no training rows, every token maps to the unknown word and both scores are 0. Empty input
    produces an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    rows = corpus.documents(docs, is_training.eqNullSafe(True).alias("trains"))
    counted = count_ngrams(rows, order, **size_options)
    return counted.map_blocks(
        partial(_score_block, counted.totals, fit_mixture_weights(counted)),
        """doc_id BIGINT, trains BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
        unigram_score DOUBLE, score DOUBLE""",
    )


def fit_mixture_weights(counted: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by observed context depth, count magnitude and component.

    Each bucket is fitted independently in one task, on a table whose size is bounded by
    quantisation. A bucket with no held-out tokens uses the weights of the nearest magnitude.
    """
    order = counted.order

    def fit_bucket(events: pa.Table) -> pa.Table:
        bucket = events["bucket"][0].as_py()
        shifts = 8 * np.arange(bucket // _NUM_COUNT_BUCKETS + 1)
        sorted_events = events.sort_by("steps")
        steps = sorted_events["steps"].to_numpy()[:, None] >> shifts & 0xFF
        estimates = np.where(
            steps == _ZERO_STEP, 0, 2.0 ** (-steps / _STEPS_PER_OCTAVE)
        )
        bucket_weights = maximise_likelihood(
            estimates, sorted_events["tokens"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    fitted_weights = (
        counted.map_blocks(
            partial(_count_held_out_estimates, counted.totals),
            "bucket LONG, steps LONG, n LONG",
        )
        .groupBy("bucket", "steps")
        .agg(F.sum("n").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket LONG, weights ARRAY<DOUBLE>")
    )
    weights_by_bucket = dict(written(fitted_weights).collect())
    weights = np.zeros((order + 1, _NUM_COUNT_BUCKETS, order + 1))
    for depth, magnitude in np.ndindex(order + 1, _NUM_COUNT_BUCKETS):
        depth_buckets = sorted(
            bucket
            for bucket in weights_by_bucket
            if bucket // _NUM_COUNT_BUCKETS == depth
        )
        nearest = min(
            depth_buckets,
            key=lambda bucket: abs(bucket % _NUM_COUNT_BUCKETS - magnitude),
            default=None,
        )
        weights[depth, magnitude, : depth + 1] = weights_by_bucket.get(
            nearest, 1 / (depth + 1)
        )
    return weights


def maximise_likelihood(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column of ``estimates`` by EM, weighting rows by ``token_counts``.

    Each column gets a pseudocount of one so that no weight drops to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    log_likelihood = -np.inf
    while True:
        mixture_probs = estimates @ weights
        prev_log_likelihood = log_likelihood
        log_likelihood = token_counts @ np.log(mixture_probs) + np.log(weights).sum()
        if log_likelihood - prev_log_likelihood <= 1e-7 * token_counts.sum():
            return weights
        expected_counts = weights * ((token_counts / mixture_probs) @ estimates) + 1
        weights = expected_counts / expected_counts.sum()


def _compute_estimates(
    counts: Sequence[np.ndarray],
    offsets: np.ndarray,
    total_tokens: np.ndarray | int,
    totals: TrainingTotals,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and probability estimates, from uniform up to the highest order.

    Every occurrence of a context is followed by a token, so its count equals that of the
    lower-order n-gram at the previous position. Start padding occurs once per text.
    """
    size = len(counts[0])
    context_counts = [np.broadcast_to(total_tokens, size)]
    context_counts += [
        previous(lower_counts, offsets, totals.texts) for lower_counts in counts[:-1]
    ]
    bucket = np.zeros(size, np.int64)
    for depth, context_count in enumerate(context_counts, 1):
        magnitude = np.frexp(context_count)[1] if depth > 1 else 0
        bucket = np.where(
            context_count > 0, depth * _NUM_COUNT_BUCKETS + magnitude, bucket
        )
    uniform = np.broadcast_to(1 / (totals.words + 1), size)
    return bucket, [
        uniform,
        *(count / np.maximum(total, 1) for count, total in zip(counts, context_counts)),
    ]


def _count_held_out_estimates(totals: TrainingTotals, block: CountedBlock) -> pa.Table:
    """Count training tokens by bucket and quantised estimates, holding out each token's text."""
    text_indices = owners(block.offsets)
    for grams, counts in zip(block.grams, block.counts):
        _, inverse, in_text_counts = np.unique(
            text_indices << 32 | grams, return_inverse=True, return_counts=True
        )
        counts -= in_text_counts[inverse]
    remaining_tokens = totals.tokens - np.diff(block.offsets)[text_indices]
    remaining_totals = replace(totals, texts=totals.texts - 1)
    bucket, estimates = _compute_estimates(
        block.counts, block.offsets, remaining_tokens, remaining_totals
    )
    is_training = block.trains[text_indices]
    events = bucket[is_training]
    for estimate in (estimate[is_training] for estimate in reversed(estimates)):
        log2_probs = np.log2(
            estimate, out=np.full(len(estimate), -np.inf), where=estimate > 0
        )
        steps = np.minimum(np.rint(-_STEPS_PER_OCTAVE * log2_probs), _ZERO_STEP)
        events = events << 8 | steps.astype(np.int64)
    events, token_counts = np.unique(events, return_counts=True)
    bucket, steps = np.divmod(events, 1 << 8 * len(estimates))
    return pa.table({"bucket": bucket, "steps": steps, "n": token_counts})


def _score_block(
    totals: TrainingTotals, weights: np.ndarray, block: CountedBlock
) -> pa.Table:
    bucket, estimates = _compute_estimates(
        block.counts, block.offsets, totals.tokens, totals
    )
    component_weights = weights.reshape(-1, len(estimates)).T
    mixture_probs = sum(
        weight[bucket] * estimate
        for weight, estimate in zip(component_weights, estimates)
    )
    unigram_probs = (block.counts[0] + 1) / (totals.tokens + totals.words + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums(block.counts[0] > 0, block.offsets),
            "train_tokens": np.full(len(block.trains), totals.tokens),
            "unigram_score": segment_sums(np.log10(unigram_probs), block.offsets),
            "score": segment_sums(np.log10(mixture_probs), block.offsets),
        }
    )
