"""Text encoding and decoding with a ``tokenizers`` BPE vocabulary that has an end-of-word suffix.

Each chunk of texts is deduplicated into distinct words and then into distinct pieces (pre-tokens),
and only those pieces are encoded (see ``merges``). The token ids match the library's output.
"""

import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from songwire.llm.arrays import lengths_to_offsets
from songwire.llm.merges import NUM_SYMBOLS, WORD_END, MergeTable
from songwire.llm.texts import (
    PRESERVE_CASE_TABLE,
    Words,
    as_struct,
    iter_chunk_slices,
    from_byte_buffers,
    matches_regex,
    apply_text_udf,
    to_byte_buffers,
)

# Larger chunks mean that fewer words are re-encoded across chunks.
ENCODING_CHUNK_BYTES = 6 * 1024 * 1024

_PIECE_CHUNK_BYTES = 128 * 1024
_DECODE_BATCH_ROWS = 1024
# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul: blocks where Python and the library
# agree on casing, character classes and composition. Other words fall back to the library splitter.
_STABLE_UNICODE_RANGES = (
    r"\x{0}-\x{52F}\x{1E00}-\x{206F}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
_MARK, _LETTER, _DIGIT, _SPACE, _BREAK = range(5)
# Pre-tokenisation and normalisation settings that a supported tokenizer file must use.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Tokenizer:
    """A lower-casing, byte-level BPE tokenizer with an end-of-word suffix, loaded from a JSON file.

    The file is read on the driver, and its lookup tables are shipped with the tasks. Null text is
    treated as empty and produces no ids. There is no truncation or padding, and special tokens are
    never added, but any that appear literally in a text are mapped to their ids. Texts are encoded
    independently without a shuffle, so document ids, duplicate rows and empty tables need no
    special handling.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        tokens, merge_pairs = _order_tokens_by_merge_rank(model)
        special_symbols = [
            [*token.encode()[:-1], token.encode()[-1] + WORD_END]
            for token in special_tokens
        ]
        token_to_id = model["vocab"] | special_tokens
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._merges = MergeTable(merge_pairs, special_symbols)
        self._ids = np.array(
            [token_to_id[token] for token in [*tokens, *special_tokens]], np.int32
        )
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._special = "|".join(map(regex.escape, special_tokens)) or r"[^\s\S]"
        self._kinds = _build_character_classes()
        self._normalizer = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_PRETOKENIZE_PATTERN), "removed", True
        )

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as an array of token ids."""
        return apply_text_udf(
            self.encode_chunk, text, "ARRAY<INT>", ENCODING_CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ``ids`` into space-separated tokens, skipping unknown and null ids."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield self.decode_chunk(batch[start : start + _DECODE_BATCH_ROWS])

        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self._names) - 1)
        )
        return F.arrow_udf(decode_batches, "STRING")(F.coalesce(valid_ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` (see ``serialize_ids``) and ``decoded`` text in one pass."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_chunk(texts)
            return as_struct(
                ids=serialize_ids(*flatten_ids(ids)), decoded=self.decode_chunk(ids)
            )

        return apply_text_udf(
            encode_and_decode,
            text,
            "ids BINARY, decoded STRING",
            ENCODING_CHUNK_BYTES // 2,
        )

    def encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts, PRESERVE_CASE_TABLE)
        pieces, offsets = self._split(words.vocabulary)
        piece_dict = pieces.dictionary_encode()
        ids_by_word = _concat_selected_lists(
            self._encode_pieces(piece_dict.dictionary), piece_dict.indices, offsets
        )
        return _concat_selected_lists(ids_by_word, words.ids, words.offsets)

    def decode_chunk(self, ids: pa.ListArray) -> pa.Array:
        flat_ids, offsets = flatten_ids(ids)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._names.take(flat_ids)), " "
        )

    def _split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenise ``words``, returning the normalised pieces and the per-word offsets."""
        needs_fallback = matches_regex(
            words, f"[^{_STABLE_UNICODE_RANGES}]|'|{self._special}"
        )
        fast_pieces = self._split_by_kind(words.filter(~needs_fallback))
        fallback_pieces = [
            self._split_by_library(word)
            for word in words.filter(needs_fallback).to_pylist()
        ]
        indices = (
            np.where(
                needs_fallback,
                len(fast_pieces) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        pieces = pa.concat_arrays(
            [fast_pieces, pa.array(fallback_pieces, fast_pieces.type)]
        ).take(indices)
        return pieces.values, pieces.offsets.to_numpy()

    def _split_by_kind(self, words: pa.Array) -> pa.ListArray:
        """Split apostrophe-free words into single digits, letter runs and runs of other symbols."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[
            0
        ].as_py()
        # The library lower-cases each character independently, so it never produces a final sigma.
        lines = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower() + "\n"
        classes = self._kinds[np.frombuffer(lines.encode("utf-32-le"), "<u4")]
        is_start = (
            (classes != np.roll(classes, 1)) | (classes == _DIGIT) | (classes == _BREAK)
        )
        data = np.frombuffer(lines.encode(), np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)[is_start]
        spans = from_byte_buffers(data, np.append(starts, len(data)), pa.string())
        classes = classes[is_start]
        is_piece = (classes != _SPACE) & (classes != _BREAK)
        offsets = np.append(0, np.cumsum(is_piece)[classes == _BREAK])
        return pa.ListArray.from_arrays(
            offsets[: len(words) + 1], spans.filter(is_piece)
        )

    def _split_by_library(self, word: str) -> list[str]:
        pieces = []
        for index, part in enumerate(regex.split(f"({self._special})", word)):
            if index % 2:
                pieces.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pieces.extend(piece for piece, _ in pre_tokens)
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for chunk_slice in iter_chunk_slices(pieces, _PIECE_CHUNK_BYTES):
            data, offsets = to_byte_buffers(pieces[chunk_slice])
            symbols = data.astype(np.int64)
            symbols[offsets[1:] - 1] += WORD_END
            tokens, offsets = self._merges.encode(symbols, offsets)
            parts.append(pa.ListArray.from_arrays(offsets, self._ids[tokens]))
        return pa.concat_arrays(parts)


def flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().to_numpy(), lengths_to_offsets(ids.value_lengths().to_numpy())


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of ids as little-endian uint32, the format training loaders expect."""
    return from_byte_buffers(ids.astype("<u4").view(np.uint8), 4 * offsets, pa.binary())


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate them within each ``offsets`` segment."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.to_numpy()[offsets], selected.values
    )


def _build_character_classes() -> np.ndarray:
    characters = "".join(map(chr, range(0x10000)))
    classes = np.full(len(characters), _MARK, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\pL+",
        _DIGIT: r"\pN+",
        _SPACE: r"\s+",
        _BREAK: "\n",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(model.get(option) for option in unsupported_options)
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PRETOKENIZE_PATTERN}
        and not steps[1]["add_prefix_space"]
        and not any(token["normalized"] for token in spec["added_tokens"])
        and spec["decoder"] is None
    ):
        raise ValueError(
            "not a lower-casing byte-level BPE tokenizer with an end-of-word suffix"
        )


def _order_tokens_by_merge_rank(model: dict) -> tuple[list[str], np.ndarray]:
    """Return the tokens in merge order and the ranks of the two earlier tokens each merge joins."""
    # Visible bytes map to their own character; the rest map to code points starting at U+0100.
    extra_code_points = iter(range(256, 512))
    alphabet = [
        chr(b if chr(b).isprintable() and b != 32 else next(extra_code_points))
        for b in range(256)
    ]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    tokens = [
        *alphabet,
        *(char + model["end_of_word_suffix"] for char in alphabet),
        *(left + right for left, right in merges),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pairs = np.array(
        [[ranks[left], ranks[right]] for left, right in merges], np.int64
    ).reshape(-1, 2)
    if (
        len(ranks) < len(tokens)
        or (pairs.max(axis=1) >= NUM_SYMBOLS + np.arange(len(pairs))).any()
    ):
        raise ValueError(
            "every token must come from exactly one merge of two older tokens"
        )
    return tokens, pairs
