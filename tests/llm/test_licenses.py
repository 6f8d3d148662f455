import random
import re

import numpy as np
import pyarrow as pa
import pytest

from songwire.llm.licenses import (
    LICENSE_PHRASES,
    LicenseScanner,
    scan_licenses,
    load_standard_templates,
)
from songwire.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_numbered_documents,
    random_prose,
)

MIT = load_standard_templates()["mit"][-1]


def scan_license_spans(text: str) -> list[dict]:
    return LicenseScanner().scan_chunk(pa.array([text]))[0]["spans"].as_py()


@pytest.mark.parametrize("seed", range(10))
def test_matching_statistics_match_brute_force_search(seed):
    rng = random.Random(seed)
    templates = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(4)]
    texts = [
        rng.choices(range(-1, 4), [1, 9, 9, 9, 1], k=60),
        templates[0],
        templates[1] + templates[2],
    ]
    automaton = SuffixAutomaton(templates, alphabet=4)
    offsets = np.cumsum([0, *map(len, texts)])
    matches = zip(*automaton.matching_statistics(np.concatenate(texts), offsets))

    def find_end_positions(pattern: list[int]) -> set:
        return {
            (index, stop)
            for index, tokens in enumerate(templates)
            for stop in range(len(pattern), len(tokens) + 1)
            if tokens[stop - len(pattern) : stop] == pattern
        }

    prefixes = [text[: stop + 1] for text in texts for stop in range(len(text))]
    for prefix, (state, length) in zip(prefixes, matches, strict=True):
        longest_suffix = next(
            prefix[start:]
            for start in range(len(prefix) + 1)
            if find_end_positions(prefix[start:])
        )
        assert length == len(longest_suffix)
        assert not longest_suffix or set(automaton.ends[state]) == find_end_positions(
            longest_suffix
        )


def test_every_embedded_template_matches_with_full_coverage():
    templates = [
        (label, text)
        for label, texts in load_standard_templates().items()
        for text in texts
    ]
    texts = pa.array([f"ka to {text.upper()} mi" for _, text in templates])
    results = LicenseScanner().scan_chunk(texts)
    for (label, _), findings in zip(templates, results.to_pylist()):
        expected_span = {
            "label": label,
            "start": 2,
            "stop": findings["n_words"] - 1,
            "coverage": 1,
        }
        assert expected_span in findings["spans"]
        assert {span["label"] for span in findings["spans"]} == {label}


def test_matches_are_chained_across_edits_unless_reordered_or_far_apart():
    edited = (
        MIT.replace("any person", "anyone else")
        .replace(" merge,", "")
        .replace("sell", "let")
    )
    (span,) = scan_license_spans(edited)
    assert span["label"] == "mit" and span["start"] == 0 and 0.9 < span["coverage"] < 1
    assert [span["coverage"] for span in scan_license_spans(f"{MIT} {MIT}")] == [1, 1]

    words = MIT.split()
    fragments = [
        " ".join(words[start : start + 30]) for start in range(0, len(words), 30)
    ]
    assert scan_license_spans(" ".join(reversed(fragments))) == []
    assert (
        scan_license_spans(f" {random_prose(random.Random(1), 30)} ".join(fragments))
        == []
    )
    assert scan_license_spans("Licensed under the terms that follow") == []


def test_locates_every_license_mention(spark):
    rng = random.Random(2)
    parts = [
        "MIT",
        "license",
        "Apache-",
        "general public",
        "the",
        "under",
        "élicense",
        "_",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "mit", "license"]
    texts += [" ".join(rng.choices(parts, k=30)) for _ in range(99)]
    for row, text in zip(
        collect_sorted(scan_licenses(make_numbered_documents(spark, texts))),
        texts,
        strict=True,
    ):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        expected = {
            (label, start)
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert (row.n_words, sorted(row.mentions)) == (len(words), sorted(expected))
        assert (row.labels, row.score) == (sorted({label for label, _ in expected}), 0)
