"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). The initial DFA accepts every sequence of base symbols. Each merge ``left + right = merged``
then updates it as follows:

- every state with a transition on ``left`` gains a transition on ``merged``;
- that transition leads to a new state, which copies the transitions of the state after ``right``;
- the state after ``left`` loses its transition on ``right``.

Each state therefore represents the last token read. Nearly all of the billions of possible
transitions exist, so the table stores only the missing ones. A missing transition on ``right`` is
inherited by every token later built with ``right`` as its left part. Columns are ordered so that
these tokens are adjacent, which lets each update be stored as a single column range.

A word has exactly one accepted tokenization, which the encoder finds without applying any merges.
It greedily takes the longest token with a valid transition and backtracks from dead ends. Every
prefix also has one accepted tokenization, so no position is reached twice and the running time is
linear in the word length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Sentinel for "no token". Also the start state, which has no missing transitions.
_NONE = -1


@dataclass
class Automaton:
    """Lookup tables for the DFA. Tokens are integer IDs, and a word is a sequence of base symbols.

    Attributes:
        width: Exclusive upper bound on IDs and columns. A pair is packed as
            ``first * width + second``.
        columns: Each token's column in the transition table.
        gaps: Sorted (state, column) pairs marking the start and end of each range of missing
            transitions.
        lengths: Each token's length in symbols.
        shorter: For each token, the longest token that is a proper prefix of it.
        edges: The (node, symbol) pairs of the token trie. Edge ``n`` leads to node ``n``, and
            node 0 is the root.
        spelled: The token at each trie node.
    """

    width: int
    columns: np.ndarray
    gaps: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    edges: np.ndarray
    spelled: np.ndarray

    def __post_init__(self):
        self._edge_index = pd.Index(self.edges)
        # Scalar lookups are much faster on dicts and memoryviews than on NumPy arrays.
        self._nodes = {edge: node for node, edge in enumerate(self.edges.tolist())}
        self._spelled = memoryview(self.spelled)
        self._views = tuple(
            map(memoryview, (self.gaps, self.columns, self.lengths, self.shorter))
        )

    def encode(self, word: Sequence[int]) -> list[int]:
        """Encode one word as token IDs."""
        gaps, columns, lengths, prefix_tokens = self._views
        path = [_NONE]
        pos = 0
        token = self._longest(word, 0)
        while pos < len(word):
            if token == _NONE:
                pos -= lengths[path[-1]]
                token = prefix_tokens[path.pop()]
            elif bisect_right(gaps, path[-1] * self.width + columns[token]) % 2:
                token = prefix_tokens[token]
            else:
                path.append(token)
                pos += lengths[token]
                token = self._longest(word, pos)
        return path[1:]

    def encode_many(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of concatenated short words, vectorizing each step across the batch.

        Returns the flattened token IDs and each word's offsets into them.
        """
        token_ending_at = np.full(len(symbols) + 1, _NONE)
        start, end = offsets[:-1], offsets[1:]
        pos = start.copy()
        token = self._longest_of_many(symbols, start, end)
        while (active := pos < end).any():
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
            state = np.where(pos > start, token_ending_at[pos], _NONE)
            transitions = state * self.width + self.columns[token]
            is_allowed = np.searchsorted(self.gaps, transitions, side="right") % 2 == 0
            backtrack = np.flatnonzero(token == _NONE)
            advance = np.flatnonzero(is_allowed & (token != _NONE))

            token_ending_at[pos[backtrack]], token[backtrack] = _NONE, state[backtrack]
            pos[backtrack] -= self.lengths[token[backtrack]]
            pos[advance] += self.lengths[token[advance]]
            token_ending_at[pos[advance]] = token[advance]
            token = self.shorter[token]
            token[advance] = self._longest_of_many(symbols, pos[advance], end[advance])
        is_token_end = token_ending_at != _NONE
        return token_ending_at[is_token_end], np.cumsum(is_token_end)[offsets]

    def _longest(self, word: Sequence[int], pos: int) -> int:
        node_tokens, nodes = self._spelled, self._nodes
        longest_match, node = _NONE, 0
        while pos < len(word) and (node := nodes.get(node * self.width + word[pos])):
            if node_tokens[node] != _NONE:
                longest_match = node_tokens[node]
            pos += 1
        return longest_match

    def _longest_of_many(
        self, symbols: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        longest_matches = np.full(len(pos), _NONE)
        word_indices = np.flatnonzero(pos < end)
        pos = pos[word_indices]
        node = np.zeros(len(word_indices), np.int64)
        while len(word_indices):
            node = self._edge_index.get_indexer(node * self.width + symbols[pos])
            matched = np.flatnonzero((node > 0) & (self.spelled[node] != _NONE))
            longest_matches[word_indices[matched]] = self.spelled[node[matched]]
            active = np.flatnonzero((node > 0) & (pos + 1 < end[word_indices]))
            word_indices = word_indices[active]
            pos = pos[active] + 1
            node = node[active]
        return longest_matches


def compile_merges(
    symbols: Iterable[int], merges: Iterable[tuple[int, int, int]]
) -> Automaton:
    """Build the DFA from ``(left, right, merged)`` merge rules, given in priority order."""
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    symbols, merges = list(token_symbols), list(merges)
    for left, right, merged in merges:
        if (
            merged in token_symbols
            or left not in token_symbols
            or right not in token_symbols
        ):
            raise ValueError(
                "each merge must make a new token out of tokens that were made before"
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]

    columns, range_ends = _order_tokens(symbols, merges)
    gaps = dict.fromkeys(symbols, ())
    for left, right, merged in merges:
        # Skip unreachable merges, whose parts are always consumed by earlier merges.
        if (
            left in gaps
            and right in gaps
            and not bisect_right(gaps[left], columns[right]) % 2
        ):
            gaps[merged] = gaps[right]
            gaps[left] = _merge_range(gaps[left], columns[right], range_ends[right])
        range_ends[left] = columns[merged]
    return _build_tables({token: token_symbols[token] for token in gaps}, columns, gaps)


def _build_tables(token_symbols: dict, columns: dict, gaps: dict) -> Automaton:
    width = max(columns) + 2
    token_columns, lengths, prefix_tokens = np.full((3, width), _NONE)
    nodes, node_tokens = {_NONE: 0}, {}
    for token, symbols in sorted(token_symbols.items(), key=lambda item: len(item[1])):
        token_columns[token], lengths[token], node = columns[token], len(symbols), 0
        for symbol in symbols:
            if node in node_tokens:
                prefix_tokens[token] = node_tokens[node]
            node = nodes.setdefault(node * width + symbol, len(nodes))
        node_tokens[node] = token
    packed_gaps = [
        np.add(bounds, state * width)
        for state, bounds in sorted(gaps.items())
        if bounds
    ]
    return Automaton(
        width,
        token_columns,
        np.concatenate([np.zeros(0, np.int64), *packed_gaps]),
        lengths,
        prefix_tokens,
        np.array(list(nodes)),
        np.array([node_tokens.get(node, _NONE) for node in nodes.values()]),
    )


def _order_tokens(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> tuple[dict, dict]:
    """Assign columns by preorder traversal, visiting the latest merges first.

    A merged token is a child of its left part. Returns each token's column and the exclusive end
    of its subtree's column range.
    """
    children = defaultdict(list)
    subtree_sizes = defaultdict(lambda: 1)
    for left, _, merged in reversed(merges):
        children[left].append(merged)
        subtree_sizes[left] += subtree_sizes[merged]
    columns, stack = {}, symbols[::-1]
    while stack:
        token = stack.pop()
        columns[token] = len(columns)
        stack.extend(reversed(children[token]))
    return columns, {
        token: column + subtree_sizes[token] for token, column in columns.items()
    }


def _merge_range(bounds: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Insert a range, merging any it overlaps. ``start`` must lie outside all existing ranges."""
    start_index = bisect_right(bounds, start)
    end_index = bisect_right(bounds, end)
    return (
        *bounds[:start_index],
        start,
        *(() if end_index % 2 else (end,)),
        *bounds[end_index:],
    )
