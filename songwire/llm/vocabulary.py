"""The quality model's closed vocabulary: frequent words verbatim, and shape tokens for the rest."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songwire.llm.arrays import lengths_to_offsets, segment_sums
from songwire.llm.texts import (
    PRESERVE_CASE_TABLE,
    Words,
    find_word_indices,
    to_byte_buffers,
    translate_bytes,
)

START, END, STUTTER = 0, 1, 2

# A word's shape is a bitmask of these flags.
_SMALL, _CAPITAL, _INNER_CAPITAL, _DIGIT, _PUNCTUATION, _INNER_PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_FIRST_SHAPE_ID = STUTTER + 1
_FIRST_WORD_ID = _FIRST_SHAPE_ID + 2 * _SYMBOL
_BYTE_SHAPE_FLAGS = {
    **dict.fromkeys(range(128), _SYMBOL),
    **dict.fromkeys([*string.ascii_lowercase.encode(), *range(128, 256)], _SMALL),
    **dict.fromkeys(string.ascii_uppercase.encode(), _INNER_CAPITAL),
    **dict.fromkeys(string.digits.encode(), _DIGIT),
    **dict.fromkeys(b".,;:!?'\"()-", _INNER_PUNCTUATION),
}


@dataclass(frozen=True)
class Vocabulary:
    """Unknown words become the token of their shape, so a rare name is ordinary while ``BUY!!`` is
    not. A word that repeats the two before it becomes ``STUTTER``, which is never learned: to an
    n-gram model, "the the the the" would look likelier than prose."""

    words: pa.Array

    @property
    def size(self) -> int:
        return _FIRST_WORD_ID + len(self.words)

    def tokens(
        self, texts: pa.Array, learning: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``END`` after each text, and the text offsets."""
        words = Words.of(texts, PRESERVE_CASE_TABLE)
        indices = find_word_indices(words.vocabulary, self.words)
        word_to_token = np.where(
            indices < 0,
            _FIRST_SHAPE_ID + _compute_word_shapes(words.vocabulary),
            _FIRST_WORD_ID + indices,
        )
        tokens = word_to_token[words.ids]
        offsets = words.offsets
        is_repeat = np.zeros(len(tokens) + 1, bool)
        is_repeat[1:-1] = words.ids[1:] == words.ids[:-1]
        is_repeat[offsets] = False
        is_stutter = (is_repeat & np.roll(is_repeat, 1))[:-1]
        tokens[is_stutter] = STUTTER
        if learning:
            tokens = tokens[~is_stutter]
            offsets = lengths_to_offsets(segment_sums(~is_stutter, offsets))
        return np.insert(tokens, offsets[1:], END), offsets + np.arange(len(offsets))


def build_vocabulary(texts: DataFrame, max_size: int) -> Vocabulary:
    """Build a vocabulary of at most ``max_size`` tokens, ranking words by document frequency.

    Words found in only one ``text`` are excluded, so they train the shape token probabilities.
    """
    words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    doc_freqs = texts.select(F.explode(words).alias("word")).groupBy("word").count()
    top_words = (
        doc_freqs.filter("count > 1")
        .orderBy(F.desc("count"), "word")
        .limit(max_size - _FIRST_WORD_ID)
    )
    return Vocabulary(pa.array([row.word for row in top_words.collect()], pa.string()))


def is_shape_token(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the ``tokens`` that represent out-of-vocabulary words."""
    return (tokens >= _FIRST_SHAPE_ID) & (tokens < _FIRST_WORD_ID)


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(words)
    flags = translate_bytes(
        data, bytes(_BYTE_SHAPE_FLAGS[byte] for byte in range(256))
    ).copy()
    first, last = offsets[:-1], offsets[1:] - 1
    flags[first[flags[first] == _INNER_CAPITAL]] = _CAPITAL
    flags[last[flags[last] == _INNER_PUNCTUATION]] = _PUNCTUATION
    return np.bitwise_or.reduceat(flags, first).astype(np.int64)
