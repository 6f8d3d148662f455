"""Working on many texts at once inside a task, in chunks of bounded size."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from songwire.llm.arrays import lengths_to_offsets, ranges, segment_sums

CHUNK_BYTES = 2 * 1024 * 1024
WHITESPACE = string.whitespace.encode()

_SPACE = ord(" ")


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """A byte table that turns ``separators`` into spaces and perhaps A-Z into a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


PRESERVE_CASE_TABLE = build_translation_table(WHITESPACE, lower_case=False)
LOWER_CASE_TABLE = build_translation_table(WHITESPACE, lower_case=True)
ALPHANUMERIC_TABLE = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower_case=True
)


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive rows with up to ``max_bytes`` of text. A longer text is a chunk by itself."""
    _, offsets = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        yield slice(start, start := max(stop, start + 1))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut by the size of their ``text`` column."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], max_bytes):
            yield batch[rows]
        release_memory()


def release_memory() -> None:
    """Hand back what Arrow has freed. Workers outlive their tasks, and idle ones would keep it."""
    pa.default_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Text as tasks expect it: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that ``function`` computes from chunks of ``text``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_chunk_slices(texts, max_bytes):
                yield function(texts[rows])
            release_memory()

    return F.arrow_udf(apply, result_type)(sanitize_text(text))


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, without copying them, and the offsets of the strings."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    width = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(bounds, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, (offsets - offsets[0]).astype(np.int64)


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of ``text_bytes``, for the ``kind`` string or binary."""
    if offsets[-1] > np.iinfo(np.int32).max:
        raise OverflowError("a single value cannot hold more than 2 GiB")
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """How many of the ``wanted`` bytes each text holds."""
    data, offsets = to_byte_buffers(texts)
    return segment_sums(
        translate_bytes(data, bytes(b in wanted for b in range(256))), offsets
    )


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts by an ``alphabet``, and the offsets of the texts among them."""
    data, offsets = to_byte_buffers(texts)
    data = translate_bytes(data, table)
    inside = data != _SPACE
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    words = from_byte_buffers(data[inside], lengths_to_offsets(lengths), pa.string())
    return words, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Words:
    """The words of some texts as ``ids`` into their ``vocabulary``, so each is looked at once."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        words, offsets = split_words(texts, table)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Each text's sum of a value that is given for the vocabulary."""
        return segment_sums(per_word[self.ids], self.offsets)

    def take(self, rows: np.ndarray) -> "Words":
        counts = self.counts[rows]
        ids = self.ids[ranges(self.offsets[rows], counts)]
        return Words(self.vocabulary, ids, lengths_to_offsets(counts))


def find_word_indices(words: pa.Array, known: pa.Array) -> np.ndarray:
    """The index of each word in ``known``, or -1."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
