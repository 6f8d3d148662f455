import random
from collections import Counter

import numpy as np
import pyarrow as pa

from songwire.llm import text_measures as measures
from songwire.llm.quality_rules import (
    RULES,
    Cascade,
    Rule,
    apply_rules,
    order_rules_by_efficiency,
    tune_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_junk,
    make_numbered_documents,
    random_prose,
    split_words,
)


def plain_measures(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        measures.n_words: len(words),
        measures.word_chars: sum(map(len, words)),
        measures.n_symbols: sum(character in "#*$%&|<>" for character in text),
        measures.n_capitals: sum("A" <= character <= "Z" for character in text),
        measures.n_letter_words: sum(any(map(str.isalpha, word)) for word in words),
        measures.n_stutters: sum(a == b for a, b in zip(words, words[1:])),
        measures.n_lines: len(text.split("\n")),
        measures.n_dup_lines: len(lines) - len(set(lines)),
        measures.n_repeat_words: len(repeated_positions),
    }


def test_measures_match_reference_implementation():
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(["a ", "B ", "a\n"], k=n % 60)) for n in range(300)]
    expected = list(map(plain_measures, texts))
    batch = measures.Batch(pa.array(texts))
    assert len(batch.words.counts) == len(texts)
    subset = batch.take(np.arange(1, len(texts), 2))
    for measure in expected[0]:
        assert batch[measure].tolist() == [values[measure] for values in expected]
        assert subset[measure].tolist() == batch[measure][1::2].tolist()


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejection_masks = np.array(
        [[1, 1, 1, 1, 0], [1, 1, 1, 0, 0], [1, 1, 0, 0, 0], [0, 0, 0, 0, 1]], bool
    )
    assert order_rules_by_efficiency(
        np.array([40.0, 1.0, 1.0, 2.0]), rejection_masks
    ) == [1, 3, 0, 2]


def test_tuning_puts_cheap_selective_rule_first(spark):
    def slow_predicate(batch):
        np.sort(np.random.default_rng(0).random(2_000_000))
        return batch[measures.n_words] < 3

    cheap_rule = Rule("cheap", lambda batch: batch[measures.n_words] < 3)
    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda batch: np.zeros(len(batch), bool)),
        cheap_rule,
    ]
    cascade = tune_cascade(
        Cascade(rules, [measures.n_words]),
        make_numbered_documents(spark, ["a", "a b c"] * 20),
        30,
    )
    assert [rule.name for rule in cascade.rules] == ["cheap", "idle", "slow"]


def test_cascade_short_circuits_on_first_rejection(spark):
    def strict_predicate(batch):
        if (batch[measures.n_words] < 10).any():
            raise ValueError("saw a rejected text")
        return batch[measures.n_words] > 10

    verdict = Cascade([RULES[0], Rule("fussy", strict_predicate)]).verdict("text")
    result_df = make_numbered_documents(spark, [None, "a " * 10, "a " * 11]).select(
        "doc_id", verdict.rejected_by
    )
    assert collect_sorted(result_df) == [(0, "too_short"), (1, None), (2, "fussy")]


def test_rejects_junk_and_keeps_prose_regardless_of_rule_order(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, 30 + n) for n in range(40)] + [
        random_junk(rng) for _ in range(40)
    ]
    docs = make_numbered_documents(spark, texts)
    expected = [True] * 40 + [False] * 40
    assert [row.kept for row in collect_sorted(apply_rules(docs))] == expected
    reverse_order_df = docs.select(
        "doc_id", Cascade(RULES[::-1]).verdict("text").rejected_by.isNull()
    )
    assert [passed for _, passed in collect_sorted(reverse_order_df)] == expected
