"""Generalized suffix automaton (Blumer et al., 1987) over all substrings of several token lists."""

from collections.abc import Sequence

import numpy as np

_ROOT = 0


class SuffixAutomaton:
    """Substring index over token ids below ``alphabet``. In scanned text, -1 is an unknown token.

    Each state represents the substrings that share a set of end positions. ``ends[state]`` lists
    those positions as (token list index, exclusive end offset).
    """

    def __init__(self, token_lists: Sequence[Sequence[int]], alphabet: int):
        transitions, links, max_lengths = [{}], [-1], [0]
        prefixes = []
        for index, tokens in enumerate(token_lists):
            state = _ROOT
            for position, token in enumerate(tokens, 1):
                state = _extend(transitions, links, max_lengths, state, token)
                prefixes.append((state, (index, position)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in transitions]
        for state, end in prefixes:
            while state != _ROOT:
                self.ends[state].append(end)
                state = links[state]
        edges = sorted(
            (state * alphabet + token, target)
            for state, outgoing in enumerate(transitions)
            for token, target in outgoing.items()
        )
        self._edges, self._targets = np.array(
            [*edges, (np.iinfo(np.int64).max, -1)]
        ).T.copy()
        self._alphabet = alphabet
        self._links = np.array(links)
        self._longest = np.array(max_lengths)

    def ending_in(self, tokens: Sequence[int]) -> np.ndarray:
        """Return a mask of states with substrings ending in ``tokens``, which must be indexed."""
        suffix_state = self.matching_statistics(
            np.array(tokens), np.array([0, len(tokens)])
        )[0][-1]
        in_subtree = np.arange(len(self._links)) == suffix_state
        for state in np.argsort(self._longest)[1:]:
            in_subtree[state] |= in_subtree[self._links[state]]
        return in_subtree

    def matching_statistics(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token of each text.

        A match cannot span a bigram that is missing from the automaton. Texts are split at those
        bigrams into segments, most of them very short, and all segments are scanned in lockstep.
        """
        known = np.flatnonzero(tokens >= 0)
        states = np.zeros(len(tokens), np.int64)
        lengths = np.zeros(len(tokens), np.int64)
        states[known], lengths[known] = self._advance(
            states[known], lengths[known], tokens[known]
        )
        bigram_ends = known[1:][np.diff(known) == 1]
        continues_segment = np.zeros(len(tokens) + 1, bool)
        continues_segment[bigram_ends] = (
            self._move(states[bigram_ends - 1], tokens[bigram_ends]) >= 0
        )
        continues_segment[offsets] = False
        positions = np.flatnonzero(continues_segment[1:] & ~continues_segment[:-1]) + 1
        while len(positions):
            states[positions], lengths[positions] = self._advance(
                states[positions - 1], lengths[positions - 1], tokens[positions]
            )
            positions = positions[continues_segment[positions + 1]] + 1
        return states, lengths

    def _move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        edge_keys = states * self._alphabet + tokens
        edge_indices = np.searchsorted(self._edges, edge_keys)
        return np.where(
            self._edges[edge_indices] == edge_keys, self._targets[edge_indices], -1
        )

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per match, following suffix links until a transition exists."""
        targets = self._move(states, tokens)
        while len(unmatched := np.flatnonzero((targets < 0) & (states != _ROOT))):
            states[unmatched] = self._links[states[unmatched]]
            lengths[unmatched] = self._longest[states[unmatched]]
            targets[unmatched] = self._move(states[unmatched], tokens[unmatched])
        return np.maximum(targets, _ROOT), np.where(targets < 0, 0, lengths + 1)


def _extend(
    transitions: list[dict],
    links: list[int],
    max_lengths: list[int],
    last: int,
    token: int,
) -> int:
    """Append ``token`` to the prefix ending in state ``last`` and return the resulting state."""

    def add_state(outgoing: dict, link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        max_lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int) -> int:
        """Return the target state for ``token``, cloning it if it also covers longer substrings."""
        target = transitions[state][token]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], max_lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(token) == target:
            transitions[state][token], state = clone, links[state]
        return clone

    if token in transitions[last]:
        return get_or_clone_target(last)
    new_state = add_state({}, _ROOT, max_lengths[last] + 1)
    while last >= 0 and token not in transitions[last]:
        transitions[last][token], last = new_state, links[last]
    if last >= 0:
        links[new_state] = get_or_clone_target(last)
    return new_state
