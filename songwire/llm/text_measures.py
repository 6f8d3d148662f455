"""Per-text counts used by the quality rules. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from songwire.llm.arrays import owners, segment_sums
from songwire.llm.texts import PRESERVE_CASE_TABLE, Words, count_bytes, matches_regex

REPEAT_WINDOW = 5

Measure = Callable[["Batch"], np.ndarray]


class Batch:
    """A batch of texts. ``batch[measure]`` lazily computes and caches a measure for all of them."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._words: Words | None = None
        self._known: dict[Measure, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]

    @property
    def words(self) -> Words:
        if self._words is None:
            self._words = Words.of(self.texts, PRESERVE_CASE_TABLE)
        return self._words

    def take(self, indices: np.ndarray) -> "Batch":
        """Return a batch of the texts at ``indices``, preserving cached words and measures."""
        subset = Batch(self.texts.take(indices))
        subset._words = None if self._words is None else self._words.take(indices)
        subset._known = {
            measure: values[indices] for measure, values in self._known.items()
        }
        return subset


def n_words(batch: Batch) -> np.ndarray:
    return batch.words.counts


def word_chars(batch: Batch) -> np.ndarray:
    """Count the Unicode code points in each text's words."""
    return batch.words.total(pc.utf8_length(batch.words.vocabulary).to_numpy())


def n_symbols(batch: Batch) -> np.ndarray:
    """Count characters that are typical of markup and decoration."""
    return count_bytes(batch.texts, b"#*$%&|<>")


def n_capitals(batch: Batch) -> np.ndarray:
    return count_bytes(batch.texts, string.ascii_uppercase.encode())


def n_letter_words(batch: Batch) -> np.ndarray:
    """Count words that contain at least one letter in any script."""
    return batch.words.total(matches_regex(batch.words.vocabulary, r"\pL"))


def n_stutters(batch: Batch) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    words = batch.words
    is_repeat = np.zeros(len(words.ids) + 1, bool)
    is_repeat[1:-1] = words.ids[1:] == words.ids[:-1]
    is_repeat[words.offsets] = False
    return segment_sums(is_repeat[:-1], words.offsets)


def n_lines(batch: Batch) -> np.ndarray:
    return count_bytes(batch.texts, b"\n") + 1


def n_dup_lines(batch: Batch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines_per_text = pc.split_pattern(batch.texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_words = matches_regex(lines.dictionary, r"[^\x20\x09-\x0D]")[line_ids]
    keys = np.sort(
        (pc.list_parent_indices(lines_per_text).to_numpy() << 32 | line_ids)[has_words]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(batch))


def n_repeat_words(batch: Batch) -> np.ndarray:
    """Count words covered by 5-grams that repeat within a text, including the first occurrence.

    N-grams are extended one word at a time and pruned once unique, so no hashing is needed.
    """
    words = batch.words
    text_indices = owners(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    group_ids = text_indices[starts]
    for step in range(REPEAT_WINDOW):
        ngram_keys = group_ids << 32 | words.ids[starts + step]
        _, group_ids, group_sizes = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        repeated = group_sizes[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    covered = np.zeros(len(text_indices), bool)
    for step in range(REPEAT_WINDOW):
        covered[starts + step] = True
    return segment_sums(covered, words.offsets)
