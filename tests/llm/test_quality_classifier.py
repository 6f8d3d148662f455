import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from songwire.llm.kneser_ney import fit_kneser_ney
from songwire.llm.quality_classifier import QualitySettings, classify_quality
from songwire.llm.vocabulary import END, START, STUTTER, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_junk,
    make_numbered_documents,
    random_prose,
)


class ReferenceKneserNey:
    """Recursive reference implementation of modified Kneser-Ney smoothing (Chen and Goodman)."""

    def __init__(self, grams: list[tuple], tokens: int):
        self.tokens = tokens
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(grams)
        for n in range(len(grams[0]), 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [0, *self.estimated(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimated(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.tokens
        next_counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            next_counts[ngram[-1]]
            - discounts[min(next_counts[ngram[-1]], 3)]
            + backoff_mass * lower_order_prob
        ) / next_counts.total()


def test_unknown_words_map_to_shapes_and_repetitions_are_excluded_from_training():
    vocabulary = Vocabulary(pa.array(["the"]))
    texts = pa.array(["the the the the", "the cat dog Dog DOG!!"])
    tokens, offsets = vocabulary.tokens(texts)
    the_id = vocabulary.size - 1
    assert tokens[:6].tolist() == [the_id, the_id, STUTTER, STUTTER, END, the_id]
    assert tokens[6] == tokens[7] and len(set(tokens[7:10])) == 3
    assert offsets.tolist() == [0, 5, 11]
    assert vocabulary.tokens(texts, learning=True)[1].tolist() == [0, 3, 9]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_join_probabilities_match_reference_model(spark, order):
    rng = random.Random(order)
    trusted_texts = [random_prose(rng, 60) for _ in range(60)] + ["", "ka ka ka ka to"]
    texts = [
        *EDGE_CASE_TEXTS,
        *trusted_texts[:3],
        random_prose(rng, 200),
        random_junk(rng),
    ]
    model = fit_kneser_ney(
        make_numbered_documents(spark, trusted_texts), order, vocabulary_size=200
    )
    vocabulary = model.grams.vocabulary

    def extract_ngrams(text: str | None, learning: bool = False) -> list[tuple]:
        tokens = [START] * (order - 1) + [
            *vocabulary.tokens(pa.array([text or ""]), learning)[0]
        ]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    training_ngrams = [
        ngram for text in trusted_texts for ngram in extract_ngrams(text, learning=True)
    ]
    reference = ReferenceKneserNey(training_ngrams, vocabulary.size - 1)
    continuations = (
        (*training_ngrams[5][:-1], token) for token in range(1, vocabulary.size)
    )
    assert sum(map(reference.probability, continuations)) == pytest.approx(1)

    keyed_df = make_numbered_documents(spark, texts).withColumnRenamed("doc_id", "key")
    scores_df = model.log_probabilities(keyed_df, text_bytes=3 << 29)
    for row, text in zip(sorted(scores_df.collect()), texts, strict=True):
        expected = [
            math.log10(reference.probability(ngram)) for ngram in extract_ngrams(text)
        ]
        assert row.n_tokens == len(expected)
        assert row.log10_probability == pytest.approx(
            sum(expected), abs=4e-5 * len(expected)
        )


def test_thresholds_are_calibrated_per_language_on_held_out_trusted_texts(spark):
    rng = random.Random(5)
    languages = ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 4
    clean = [(n, random_prose(rng, 60, lang), lang) for n, lang in enumerate(languages)]
    unlabelled = [
        (1000 + n, random_prose(rng, 60), lang)
        for n, lang in enumerate(["aa", None] * 9)
    ]
    low_quality = [
        (2000 + n, random_junk(rng, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    edge_cases = [
        (3000, None, "aa"),
        (3001, " ", None),
        (None, random_junk(rng), "aa"),
        unlabelled[0],
    ]
    docs = make_documents(spark, clean + unlabelled + low_quality + edge_cases)
    rows = classify_quality(
        docs, docs.filter("doc_id < 1000"), QualitySettings()
    ).collect()
    retained_ids = [row.doc_id for row in rows if row.kept]
    assert len(rows) == docs.count()
    assert sorted(retained_ids) == sorted(
        row[0] for row in [*clean, *unlabelled, unlabelled[0]]
    )
    thresholds = {
        row.lang: round(row.max_perplexity / 10 ** (6 / row.n_tokens), 6)
        for row in rows
    }
    assert thresholds["aa"] < thresholds["bb"] and thresholds["cc"] == thresholds[None]
    aa_perplexities = [row.perplexity for row in rows if row.lang == "aa" and row.kept]
    assert (
        np.quantile(aa_perplexities, 0.9)
        < thresholds["aa"] / 4
        < max(aa_perplexities) * 1.02
    )


def test_rejects_out_of_vocabulary_texts_despite_low_perplexity(spark):
    rng = random.Random(6)

    # The random letters and the mojibake are synthetic test data.
    def make_gibberish(num_words: int, alphabet: str = string.ascii_lowercase) -> str:
        return " ".join("".join(rng.choices(alphabet, k=7)) for _ in range(num_words))

    def make_prose_with_rare_words() -> str:
        return " ".join(
            rng.sample(f"{random_prose(rng, 46)} {make_gibberish(14)}".split(), 60)
        )

    mojibake = make_gibberish(60, "абвгдежзик").encode().decode("latin-1")
    clean = [(n, make_prose_with_rare_words(), "aa") for n in range(200)]
    exempt = [
        (1000, make_gibberish(2), "aa"),
        (1001, random_prose(rng, 60, "cc"), "cc"),
    ]
    low_quality = [
        (2000, make_gibberish(60), "aa"),
        (2001, mojibake, "aa"),
        (2002, make_gibberish(3_000), None),
    ]
    docs = make_documents(spark, clean + exempt + low_quality)
    rows = classify_quality(docs, docs.filter("doc_id < 180")).collect()
    assert all(row.perplexity <= row.max_perplexity for row in rows)
    assert sorted(row.doc_id for row in rows if not row.kept) == [2000, 2001, 2002]


def test_keeps_all_non_empty_texts_when_trusted_set_is_empty(spark):
    docs = make_numbered_documents(spark, ["a b", None, "###"])
    verdicts_df = classify_quality(docs, docs.limit(0)).select(
        "doc_id", "max_perplexity", "kept"
    )
    assert sorted(verdicts_df.collect()) == [
        (0, None, True),
        (1, None, False),
        (2, None, True),
    ]
