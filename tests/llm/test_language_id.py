import itertools
import random
from dataclasses import replace

import numpy as np
import pytest

from songwire.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    make_numbered_documents,
    random_prose,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 8
    rows = [(0, random_prose(rng, 40, lang), lang) for lang in languages]
    return fit_language_model(
        make_documents(
            spark, [*rows, (0, "ka to", None), (0, None, "x"), (0, "1", "y")]
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 8, 9, 100])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codewords = build_codewords(languages)
    assert min((a != b).mean() for a, b in itertools.combinations(codewords, 2)) >= 0.5


def test_decoding_corrects_bit_errors_and_applies_bit_weights(model):
    codewords = build_codewords(16)
    uniform_model = replace(
        model, code=codewords, trust=np.full(codewords.shape, 1 / 15)
    )
    corrupted_codewords = codewords * np.where(np.arange(15) < 3, -1, 1)
    assert uniform_model.decode(corrupted_codewords).argmax(axis=1).tolist() == list(
        range(16)
    )

    opposite_codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    for bit_weights, expected_class in {(0.9, 0.1): 0, (0.1, 0.9): 1}.items():
        weighted_model = replace(
            model, code=opposite_codewords, trust=np.array([bit_weights, bit_weights])
        )
        assert weighted_model.decode(np.array([[1.0, -1.0]])).argmax() == expected_class


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rng = random.Random(2)
    languages = ["aa", "bb", "cc"] * 30
    texts = [random_prose(rng, 25, lang) for lang in languages]
    texts.append(f"{random_prose(rng, 3000)} {random_prose(rng, 90_000, 'cc')}")
    rows = collect_sorted(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    assert model.languages.to_pylist() == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in rows] == [*languages, "cc"]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in rows)


def test_mixed_texts_are_ambiguous_and_texts_without_letters_are_undetermined(
    spark, model
):
    rng = random.Random(3)
    mixed_text = f"{random_prose(rng, 280)} {random_prose(rng, 200, 'bb')}"
    texts = [mixed_text, "日本語", None, "", "12 ... \U0001f3b5"]
    rows = collect_sorted(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    assert all(row.ambiguous and row.lang_pred != "und" for row in rows[:2])
    assert [row[1:] for row in rows[2:]] == [("und", 0, True)] * 3


@pytest.mark.parametrize(
    ("lang", "expected"), [("aa", ("aa", 1, False)), (None, ("und", 0, True))]
)
def test_fits_model_with_one_or_zero_languages(spark, lang, expected):
    docs = make_documents(spark, [(0, "ka to mi", lang)])
    assert identify_languages(docs, fit_language_model(docs)).first()[1:] == expected
