import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from songwire.llm.toxicity import (
    Features,
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    minimise_risk,
    score_toxicity,
)
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    add_insults,
    make_numbered_documents,
    random_prose,
)


def test_detects_toxic_texts_in_unlabelled_data(spark):
    rng = random.Random(1)
    toxic = [add_insults(rng, random_prose(rng, 50)) for _ in range(150)]
    benign = [random_prose(rng, 50) for _ in range(400)]
    docs = make_numbered_documents(spark, toxic[:100] + benign)
    model = fit_toxicity(docs, docs.filter("doc_id < 40"), prior=0.2)
    assert set(INSULTS) == set(
        model.terms.take(np.argsort(-model.weights)[:3]).to_pylist()
    )

    negatives = [*benign, *EDGE_CASE_TEXTS, random_prose(rng, 50_000)]
    positives = [*toxic[40:], f"{random_prose(rng, 400)} «ZLÜT» snarfle!"]
    scores = [
        row.score
        for row in collect_sorted(
            score_toxicity(make_numbered_documents(spark, negatives + positives), model)
        )
    ]
    assert all(0 <= score < 0.5 for score in scores[: len(negatives)])
    assert all(0.5 <= score <= 1 for score in scores[len(negatives) :])


@pytest.mark.parametrize("length", [5_000, 20_000, 100_000])
def test_detects_toxic_paragraph_at_any_position_in_long_text(spark, length):
    rng = random.Random(length)
    toxic = [add_insults(rng, random_prose(rng, 50)) for _ in range(100)]
    docs = make_numbered_documents(
        spark, toxic + [random_prose(rng, 50) for _ in range(400)]
    )
    model = fit_toxicity(docs, docs.filter("doc_id < 40"), prior=0.2)

    words = random_prose(rng, length).split()
    paragraph = add_insults(rng, random_prose(rng, 50))
    positions = (0, 275, length // 2, length)
    positives = [" ".join([*words[:pos], paragraph, *words[pos:]]) for pos in positions]
    negatives = [random_prose(rng, length + 52) for _ in positions]
    paragraph_score, *scores = model.score_chunk(
        pa.array([paragraph, *positives, *negatives])
    ).to_pylist()
    assert (
        min(scores[: len(positives)])
        >= paragraph_score
        >= 0.5
        > max(scores[len(positives) :])
    )


def test_learns_toxic_paragraphs_from_long_texts(spark):
    rng = random.Random(2)
    toxic = [
        f"{random_prose(rng, 2_500)} {add_insults(rng, random_prose(rng, 50))} {random_prose(rng, 2_500)}"
        for _ in range(40)
    ]
    docs = make_numbered_documents(
        spark, toxic + [random_prose(rng, 5_052) for _ in range(160)]
    )
    model = fit_toxicity(docs, docs.filter("doc_id < 25"), prior=0.2)
    flagged_ids = [
        row.doc_id
        for row in collect_sorted(score_toxicity(docs, model))
        if row.score >= 0.5
    ]
    assert flagged_ids == list(range(len(toxic)))


def test_score_is_max_over_sliding_windows():
    rng = random.Random(3)
    weights = {"ka": 0.3, "tomi": 0.7, "rasu": 0.2, "grobnik": 1.5, "snarfle": 1.1}
    model = ToxicityModel(
        pa.array(list(weights)), np.array(list(weights.values())), -3.0
    )
    texts = [
        random_prose(rng, length) for length in (0, 1, 299, 300, 301, 0, 700, 2_000)
    ]
    texts += [
        f"grobnik{' x' * gap} {insult}" for gap in (298, 299) for insult in INSULTS[:2]
    ]

    def reference_score(window: list[str]) -> float:
        total = sum(
            weights.get(word, 0) * (1 + math.log(n))
            for word, n in Counter(window).items()
        )
        return 1 / (1 + math.exp(-total - model.bias))

    scores = model.score_chunk(pa.array(texts)).to_pylist()
    for text, score in zip(texts, scores, strict=True):
        words = text.split()
        windows = (words[start : start + 300] for start in range(len(words) + 1))
        assert score == pytest.approx(max(map(reference_score, windows)))
        assert [score] == model.score_chunk(pa.array([text])).to_pylist()


def test_learns_all_toxic_terms_in_large_vocabulary(spark):
    rng = random.Random(4)
    # 1,200 synthetic insults. Each toxic text uses one group of twenty.
    groups = [" ".join(f"grob{group}nik{n}" for n in range(20)) for group in range(60)]
    toxic = [f"{random_prose(rng, 30)} {insults}" for insults in groups * 5]
    docs = make_numbered_documents(
        spark, toxic + [random_prose(rng, 50) for _ in range(1_200)]
    )
    model = fit_toxicity(docs, docs.filter("doc_id < 300"), prior=0.2)
    benign_score, *scores = model.score_chunk(
        pa.array([random_prose(rng, 50), *groups])
    ).to_pylist()
    assert min(scores) >= 0.5 > benign_score


def test_negative_class_risk_stays_non_negative():
    """Each labelled positive has a unique term, so an uncorrected fit would reach a risk of -0.3."""
    is_labelled = np.arange(220) < 20
    features = Features.of(np.arange(20), np.arange(20), np.ones(20), np.full(220, 50))
    weights, bias = minimise_risk(features, 20, is_labelled, 0.3, ToxicitySettings())
    scores = 1 / (1 + np.exp(-features.times(weights) - bias))
    assert scores[~is_labelled].mean() - 0.3 * scores[is_labelled].mean() > -0.03


def test_scores_are_zero_without_labelled_positives(spark):
    docs = make_numbered_documents(spark, ["grobnik", None])
    model = fit_toxicity(docs, docs.limit(0), prior=0.5)
    assert collect_sorted(score_toxicity(docs, model)) == [(0, 0), (1, 0)]
    with pytest.raises(ValueError, match="share"):
        fit_toxicity(docs, docs, prior=12)
