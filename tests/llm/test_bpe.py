import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songwire.llm.arrays import lengths_to_offsets
from songwire.llm.bpe import Tokenizer
from songwire.llm.merges import NUM_SYMBOLS, MergeTable
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_numbered_documents


def reference_merge(symbols: list[int], pairs: list[tuple[int, int]]) -> list[int]:
    tokens = list(symbols)
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in pairs
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [NUM_SYMBOLS + rank]
    return tokens


def assert_matches_library(tokenizer, library, texts: list[str]) -> None:
    ids = tokenizer.encode_chunk(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode_chunk(ids).to_pylist() == library.decode_batch(
        expected, False
    )


@pytest.mark.parametrize("seed", range(8))
def test_only_incorrect_speculative_merges_are_rejected_and_recomputed(seed):
    rng = random.Random(seed)
    pairs = []
    vocab = {0: "a", 1: "b"}
    while len(pairs) < 12:
        sampling_weights = [len(token_text) ** -2 for token_text in vocab.values()]
        pair = tuple(rng.choices(list(vocab), sampling_weights, k=2))
        if (token_text := vocab[pair[0]] + vocab[pair[1]]) not in vocab.values():
            vocab[NUM_SYMBOLS + len(pairs)] = token_text
            pairs.append(pair)
    words = [
        list(word) for n in range(1, 10) for word in itertools.product((0, 1), repeat=n)
    ]
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets(np.array(list(map(len, words))))
    merges = MergeTable(np.array(pairs))
    expected = [reference_merge(word, pairs) for word in words]

    speculative_tokens = merges.speculate(symbols, offsets[:-1], offsets[1:])
    candidates = [
        part[part >= 0].tolist() for part in np.split(speculative_tokens, offsets[1:-1])
    ]
    is_incorrect = [
        candidate != tokens for candidate, tokens in zip(candidates, expected)
    ]
    assert (
        merges.refuted(speculative_tokens, offsets).tolist() == is_incorrect
        and any(is_incorrect)
        and not all(is_incorrect)
    )
    tokens, token_offsets = merges.encode(symbols, offsets)
    assert [part.tolist() for part in np.split(tokens, token_offsets[1:-1])] == expected


def test_long_words_contractions_and_special_tokens(tokenizer, library):
    long_words = [
        letters * n
        for letters in ("a", "ha", "!", "é")
        for n in (*range(1, 140, 3), 30_000)
    ]
    special_token_texts = [
        "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>!<|endoftext|>́"
    ]
    assert_matches_library(
        tokenizer, library, [*long_words, *special_token_texts, "ΟΔΟΣ IT'S ''ll 2025 ½"]
    )


def test_basic_multilingual_plane_matches_library(tokenizer, library):
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x10000, 7), *range(0x1F300, 0x1F340)]
    )
    texts = [f"A{c}b {c}{c}!{c}́ é{c}̣" for c in characters]
    assert_matches_library(tokenizer, library, texts)


@settings(database=None, deadline=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1))
def test_arbitrary_texts_match_library(tokenizer, library, texts):
    assert_matches_library(tokenizer, library, texts)


def test_encodes_and_decodes_spark_columns(spark, tokenizer, library):
    encoded_df = make_numbered_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", tokenizer.encode("text")
    )
    result_df = encoded_df.select(
        "doc_id", "ids", tokenizer.decode("ids"), tokenizer.round_trip("text")
    )
    for (_, ids, decoded, round_trip), text in zip(
        collect_sorted(result_df), EDGE_CASE_TEXTS, strict=True
    ):
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert (
            decoded
            == round_trip.decoded
            == library.decode(ids, skip_special_tokens=False)
        )
        assert round_trip.ids == np.array(ids, "<u4").tobytes()
    invalid_ids_df = spark.sql(
        "SELECT explode(array(array(0, NULL, -1, 99999), NULL)) AS ids"
    )
    assert invalid_ids_df.select(tokenizer.decode("ids")).collect() == [("!",), ("",)]


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="end-of-word"):
        Tokenizer(tokenizer_dir / "byte_bpe_50k.json")
