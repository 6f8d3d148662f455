"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap greedy
tokenization can therefore be verified pairwise, and only words that fail need exact merging.

Token ids are assigned in order: the 256 bytes, their end-of-word variants, then one per merge.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from songwire.llm.arrays import (
    lengths_to_offsets,
    owners,
    ranges,
    find_run_offsets,
    segment_sums,
)

WORD_END = 256
NUM_SYMBOLS = 512

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Words are merged in lockstep, so longer words are handled separately to avoid stalling the batch.
_MAX_VECTORIZED_SYMBOLS = 128


class MergeTable:
    """BPE merge rules, built from token ``pairs`` in rank order.

    ``whole_words`` are symbol sequences that each map to a single token, with ids after the merges.
    """

    def __init__(self, pairs: np.ndarray, whole_words: Sequence[Sequence[int]] = ()):
        base_tokens = np.arange(NUM_SYMBOLS)
        self._left = np.concatenate([base_tokens, pairs[:, 0]])
        self._right = np.concatenate([base_tokens, pairs[:, 1]])
        self._pairs = pd.Index(pairs[:, 0] << 32 | pairs[:, 1])
        vocab = [(symbol,) for symbol in range(NUM_SYMBOLS)]
        for left, right in pairs.tolist():
            vocab.append(vocab[left] + vocab[right])
        offsets = lengths_to_offsets(np.array([len(symbols) for symbols in vocab]))
        merged = self._merge_in_lockstep(np.concatenate(vocab), offsets)
        # A token is unreachable in any encoding unless merging its own symbols produces it.
        reachable = np.flatnonzero(
            merged[offsets[:-1]] == np.arange(len(vocab))
        ).tolist()
        entries = {token: vocab[token] for token in reachable}
        self._edges, self._token_at = _build_trie(
            entries | dict(enumerate(whole_words, len(vocab)))
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat token array and the word offsets into it."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > _MAX_VECTORIZED_SYMBOLS
        slots = self.speculate(symbols, starts[~is_long], offsets[1:][~is_long])
        failed = self.refuted(slots, offsets)
        fallback_idx = ranges(starts[failed], lengths[failed])
        slots[fallback_idx] = self._merge_in_lockstep(
            symbols[fallback_idx], lengths_to_offsets(lengths[failed])
        )
        if is_long.any():
            pair_to_token = {
                pair: token
                for token, pair in enumerate(self._pairs.tolist(), NUM_SYMBOLS)
            }
            for start, stop in zip(starts[is_long], offsets[1:][is_long]):
                slots[start:stop] = _merge_single_word(
                    symbols[start:stop].tolist(), pair_to_token
                )
        is_token = slots != _NONE
        return slots[is_token], lengths_to_offsets(segment_sums(is_token, offsets))

    def speculate(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match, storing each token in the slot of its first symbol."""
        slots = np.full(len(symbols), _NONE)
        while len(starts):
            tokens, ends = symbols[starts], starts + 1
            active = np.arange(len(starts))
            node = tokens.copy()
            pos = ends.copy()
            while len(active):
                in_bounds = pos < stops[active]
                active, pos = active[in_bounds], pos[in_bounds]
                edge = self._edges.get_indexer(
                    node[in_bounds] * NUM_SYMBOLS + symbols[pos]
                )
                found = edge >= 0
                active = active[found]
                node = edge[found] + NUM_SYMBOLS
                pos = pos[found] + 1
                token = self._token_at[node]
                is_token = token != _NONE
                tokens[active[is_token]], ends[active[is_token]] = (
                    token[is_token],
                    pos[is_token],
                )
            slots[starts] = tokens
            starts = ends[ends < stops]
            stops = stops[ends < stops]
        return slots

    def refuted(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of words containing an adjacent token pair that BPE would not produce."""
        positions = np.flatnonzero(slots != _NONE)
        tokens = slots[positions]
        word_ids = owners(offsets)[positions]
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        return failed

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of valid token pairs. Undoes the merges at each pair's boundary in reverse
        rank order, checking that no merge across the boundary would have been applied first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(active):
            has_conflict = self._merged(left, right) < rank_limit
            is_compatible[active[has_conflict]] = False
            unresolved = ~has_conflict & (np.maximum(left, right) >= NUM_SYMBOLS)
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            left_merged_last = left > right
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            rank_limit = np.where(left_merged_last, left, right + 1)
            left = np.where(left_merged_last, self._right[left], left)
            right = np.where(left_merged_last, right, self._left[right])
        return is_compatible

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank + NUM_SYMBOLS)

    def _merge_in_lockstep(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run exact BPE. Each step applies every word's lowest-rank merge, leftmost first."""
        slots = tokens.copy()
        word_ids = owners(offsets)
        positions = np.arange(len(tokens))
        candidates = np.full(len(tokens), _NO_MERGE_RANK)
        stale = positions[:-1]
        while len(positions):
            candidates[stale] = self._merged(
                slots[positions[stale]], slots[positions[stale + 1]]
            )
            bounds = find_run_offsets(word_ids)
            candidates[bounds[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(
                candidates << 32 | np.arange(len(candidates)), bounds[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE_RANK
            idx = best[has_merge] & 0xFFFFFFFF
            slots[positions[idx]], slots[positions[idx + 1]] = candidates[idx], _NONE
            keep = np.repeat(has_merge, np.diff(bounds))
            dirty = np.zeros(len(candidates), bool)
            keep[idx + 1], dirty[idx], dirty[idx - 1] = False, True, True
            positions = positions[keep]
            word_ids = word_ids[keep]
            candidates = candidates[keep]
            stale = np.flatnonzero(dirty[keep][:-1])
        return slots


def _build_trie(vocab: dict[int, Sequence[int]]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's edges, keyed by ``node * NUM_SYMBOLS + symbol``, and each node's token.
    The base symbols are the first nodes, and edge ``i`` leads to node ``NUM_SYMBOLS + i``.
    """
    children = {}
    node_tokens = list(range(NUM_SYMBOLS))
    for token, (node, *rest) in vocab.items():
        for symbol in rest:
            node = children.setdefault(node * NUM_SYMBOLS + symbol, len(node_tokens))
            if node == len(node_tokens):
                node_tokens.append(_NONE)
        node_tokens[node] = token
    return pd.Index(list(children), dtype=np.int64), np.array(node_tokens)


def _merge_single_word(slots: list[int], pair_to_token: dict[int, int]) -> list[int]:
    """Run exact BPE on one word of any length, using a min-heap of candidate merges."""
    size = len(slots)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = []

    def get_merged_token(pos: int) -> int | None:
        if pos < 0 or slots[pos] == _NONE or next_pos[pos] == size:
            return None
        return pair_to_token.get(slots[pos] << 32 | slots[next_pos[pos]])

    def push_candidates(*positions: int) -> None:
        for pos in positions:
            if (token := get_merged_token(pos)) is not None:
                heapq.heappush(heap, token << 32 | pos)

    push_candidates(*range(size))
    while heap:
        token, pos = divmod(heapq.heappop(heap), 1 << 32)
        if get_merged_token(pos) == token:
            slots[pos], slots[next_pos[pos]] = token, _NONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidates(prev_pos[pos], pos)
    return slots
