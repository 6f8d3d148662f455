import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songwire.llm.deleted_interpolation import (
    maximise_likelihood,
    fit_mixture_weights,
    score_texts,
)
from songwire.llm.ngram_counts import TrainingTotals, count_ngrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_numbered_documents,
    random_prose,
    split_words,
)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words(text, lower_case=True), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts: list):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in trigrams(text)
            for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.words = sum(len(ngram) == 1 for ngram in self.counts)

    def estimates(
        self, trigram: tuple, vocab_size: int
    ) -> tuple[tuple[int, int], list[float]]:
        usable_ngrams = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:-1]]
        ]
        count_bucket = (
            self.contexts[usable_ngrams[-1][:-1]].bit_length()
            if len(usable_ngrams) > 1
            else 0
        )
        probabilities = [
            self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in usable_ngrams
        ]
        return (len(usable_ngrams), count_bucket), [
            1 / (vocab_size + 1),
            *probabilities,
        ]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    phrases = [random_prose(rng, 5) for _ in range(30)]
    return [*EDGE_CASE_TEXTS, *(" ".join(rng.choices(phrases, k=6)) for _ in range(70))]


@pytest.fixture(scope="module")
def training(texts) -> list:
    return [text for doc_id, text in enumerate(texts) if doc_id % 4]


@pytest.fixture(scope="module")
def weights(spark, texts, training) -> np.ndarray:
    """Fit the mixture weights using many small blocks and shards."""
    docs = make_numbered_documents(spark, texts).withColumn(
        "trains", F.col("doc_id") % 4 > 0
    )
    ngram_counts = count_ngrams(docs, 3, block_bytes=900, shard_tokens=300)
    reference = ReferenceModel(training)
    assert ngram_counts.totals == TrainingTotals(
        len(training), reference.contexts[()], reference.words
    )
    return fit_mixture_weights(ngram_counts)


def test_expectation_maximisation_recovers_a_known_mixture():
    estimates = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    token_counts = 1e6 * estimates @ [0.25, 0.75]
    assert maximise_likelihood(estimates, token_counts) == pytest.approx(
        [0.25, 0.75], abs=2e-3
    )


def test_weights_maximise_leave_one_out_likelihood(training, weights):
    estimates_by_bucket = {}
    vocab_size = ReferenceModel(training).words
    for i, text in enumerate(training):
        leave_one_out_model = ReferenceModel(training[:i] + training[i + 1 :])
        for bucket, estimates in (
            leave_one_out_model.estimates(ngram, vocab_size) for ngram in trigrams(text)
        ):
            estimates_by_bucket.setdefault(bucket, []).append(estimates)
    assert len(estimates_by_bucket) > 5 and weights.sum(axis=2) == pytest.approx(1)
    for bucket, estimates in estimates_by_bucket.items():
        optimal_weights = maximise_likelihood(
            np.array(estimates), np.ones(len(estimates))
        )
        expected, actual = (
            np.log(np.dot(estimates, w[: len(optimal_weights)]))
            for w in (optimal_weights, weights[bucket])
        )
        assert actual.mean() == pytest.approx(expected.mean(), abs=0.02)


def test_scores_match_reference_model(spark, texts, training, weights):
    reference = ReferenceModel(training)
    rows = collect_sorted(
        score_texts(make_numbered_documents(spark, texts), F.col("doc_id") % 4 > 0)
    )
    for row, text in zip(rows, texts, strict=True):
        counts, total = [
            reference.counts[ngram[2:]] for ngram in trigrams(text)
        ], reference.contexts[()]
        assert row[1:5] == (
            row.doc_id % 4 > 0,
            len(counts),
            np.count_nonzero(counts),
            total,
        )
        add_one_score = sum(
            math.log10((count + 1) / (total + reference.words + 1)) for count in counts
        )
        events = [
            reference.estimates(ngram, reference.words) for ngram in trigrams(text)
        ]
        interpolated_score = sum(
            math.log10(weights[bucket][: len(estimates)] @ estimates)
            for bucket, estimates in events
        )
        assert (row.unigram_score, row.score) == pytest.approx(
            (add_one_score, interpolated_score)
        )
    held_out = [row for row in rows if not row.trains]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.unigram_score for row in held_out
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(
        make_numbered_documents(spark, ["a b", None]),
        F.lit(None).cast("boolean"),
        order=2,
    )
    assert collect_sorted(scores_df) == [
        (0, False, 3, 0, 0, 0, 0),
        (1, False, 1, 0, 0, 0, 0),
    ]
