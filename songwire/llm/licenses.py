"""Detect licence texts and notices, including modified copies, with a single suffix automaton.

Each text is scanned once against an automaton built from all templates. Long matches are then
chained per template, in both text and template order, into spans that cover most of the template.
"""

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.suffix_automaton import SuffixAutomaton
from songwire.llm.texts import (
    ALPHANUMERIC_TABLE,
    Words,
    as_struct,
    apply_text_udf,
    find_word_indices,
)

# Phrases that identify a licence regardless of context.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "coverage": pa.float64(),
    }
)
_FINDINGS_SCHEMA = """
    n_words BIGINT,
    mentions ARRAY<STRUCT<label: STRING, start: BIGINT>>,
    spans ARRAY<STRUCT<label: STRING, start: BIGINT, stop: BIGINT, coverage: DOUBLE>>"""


def load_standard_templates() -> dict[str, list[str]]:
    return tomllib.loads(resources.read_text(__package__, "license_templates.toml"))


@dataclass(frozen=True)
class _MatchChain:
    """Matches spanning text words ``start`` to ``stop`` and ending at template word ``reached``."""

    start: int
    stop: int
    reached: int
    covered: int


class LicenseScanner:
    """Scan texts for licence ``templates`` (label to texts) and ``mentions`` (phrase to label).

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A
    chain is reported if it covers ``min_coverage`` of its template and at least ``min_words``
    words. Shorter templates must match in full, since two of them may differ by a single word.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] | None = None,
        mentions: Mapping[str, str] = LICENSE_PHRASES,
        min_match: int = 3,
        max_gap: int = 24,
        min_coverage: float = 0.6,
        min_words: int = 10,
    ):
        templates = load_standard_templates() if templates is None else templates
        labelled_texts = [
            (text, label) for label, texts in templates.items() for text in texts
        ]
        texts, self._labels = zip(*mentions.items(), *labelled_texts)
        words = Words.of(pa.array(texts), ALPHANUMERIC_TABLE)
        token_lists = [
            part.tolist() for part in np.split(words.ids, words.offsets[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._sizes = words.counts
        self._automaton = SuffixAutomaton(token_lists, len(words.vocabulary))
        self._needed = np.minimum(
            self._sizes, np.maximum(min_coverage * self._sizes, min_words)
        )
        self._min_match = min_match
        self._max_gap = max_gap
        self._ends_mention = list(
            map(self._automaton.ending_in, token_lists[: len(mentions)])
        )

    def findings(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``mentions`` and ``spans``, with 0-based word offsets."""
        return apply_text_udf(self.scan_chunk, text, _FINDINGS_SCHEMA)

    def scan_chunk(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        tokens = find_word_indices(words.vocabulary, self._vocabulary)[words.ids]
        states, lengths = self._automaton.matching_statistics(tokens, words.offsets)
        return as_struct(
            n_words=words.counts,
            mentions=self._mentions(states, lengths, words.offsets),
            spans=self._spans(states, lengths, words.offsets),
        )

    def _mentions(
        self, states: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        candidates = np.flatnonzero(lengths)
        is_match = np.zeros((len(candidates), len(self._ends_mention)), bool)
        for i, is_end_state in enumerate(self._ends_mention):
            is_match[:, i] = is_end_state[states[candidates]] & (
                lengths[candidates] >= self._sizes[i]
            )
        candidate_idx, mention_idx = np.nonzero(is_match)
        match_ends = candidates[candidate_idx]
        text_ids = np.searchsorted(offsets, match_ends, "right") - 1
        mention_structs = as_struct(
            label=pa.array(self._labels).take(mention_idx),
            start=match_ends + 1 - self._sizes[mention_idx] - offsets[text_ids],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(match_ends, offsets), mention_structs
        )

    def _spans(
        self, states: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        is_maximal = np.diff(lengths, append=0) <= 0
        match_ends = np.flatnonzero(is_maximal & (lengths >= self._min_match))
        text_ids = np.searchsorted(offsets, match_ends, "right") - 1
        match_rows = np.stack(
            [
                text_ids,
                match_ends + 1 - offsets[text_ids],
                states[match_ends],
                lengths[match_ends],
            ],
            axis=1,
        )
        matches = defaultdict(list)
        for text_id, stop, state, length in match_rows.tolist():
            for template_id, template_end in self._automaton.ends[state]:
                if template_id >= len(self._ends_mention):
                    matches[text_id, template_id].append(
                        _MatchChain(stop - length, stop, template_end, length)
                    )
        spans = [[] for _ in offsets[1:]]
        for (text_id, template_id), template_matches in matches.items():
            label = self._labels[template_id]
            size = self._sizes[template_id]
            for chain in _find_best_chains(
                template_matches, self._max_gap, self._needed[template_id]
            ):
                spans[text_id].append(
                    (label, chain.start, chain.stop, chain.covered / size)
                )
        return pa.array(spans, pa.list_(_SPAN_TYPE))


def _find_best_chains(
    matches: Sequence[_MatchChain], max_gap: int, min_covered: float
) -> Iterator[_MatchChain]:
    """Yield chains covering at least ``min_covered`` words, keeping the highest coverage where
    chains overlap. ``matches`` must belong to one template and be sorted by end position.
    """
    active_chains, best = [], None
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.stop <= max_gap
        ]
        longest = match
        for chain in active_chains:
            template_advance = match.reached - chain.reached
            gain = min(match.covered, match.stop - chain.stop, template_advance)
            can_extend = gain > 0 and template_advance - match.covered <= max_gap
            if can_extend and chain.covered + gain > longest.covered:
                longest = _MatchChain(
                    chain.start, match.stop, match.reached, chain.covered + gain
                )
        active_chains.append(longest)
        if longest.covered < min_covered:
            continue
        if best and longest.start >= best.stop:
            yield best
            best = longest
        elif not best or longest.covered > best.covered:
            best = longest
    if best:
        yield best


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``spans``, ``labels`` and ``score`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``labels`` is the sorted union of mention and span labels, and ``score`` is the highest span
    coverage, or 0 if there are no spans. Full texts are scanned without a shuffle, and a null text
    has no words. Null and duplicate ids are passed through; empty input produces an empty result.
    """
    findings = (scanner or LicenseScanner()).findings("text").alias("found")
    labels = F.array_sort(F.array_union("found.mentions.label", "found.spans.label"))
    score = F.coalesce(F.array_max("found.spans.coverage"), F.lit(0.0))
    scanned_df = corpus.documents(docs_df).select("doc_id", findings)
    return scanned_df.select(
        "doc_id", "found.*", labels.alias("labels"), score.alias("score")
    )
