"""Segmentation lattices over a subword vocabulary, with n-best path search.

A forward Viterbi pass computes the best score from the start to each node. These scores are an
exact heuristic for a backward A* search, so complete paths are dequeued in score order.

Every path has a boundary between two characters that no piece spans, so a text's lattice is a chain
of lattices for the words between those boundaries. These words are short even in scripts without
spaces, and each distinct word is decoded once. The ``n`` best paths can differ from the best only
in the ``n - 1`` words with the lowest regret (the score gap between the best and second-best
paths), so only those words are searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundlake.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
    ranges_to_indices,
)
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel regret for nodes with only one path.
_NO_RUNNER_UP = 1 << 60
_LATTICE_BYTES = 1 << 20


class Trie(NamedTuple):
    """A trie over the UTF-8 bytes of vocabulary pieces, with states numbered breadth-first.

    For each state and range of 64 byte values, ``branches`` holds a bitmap of valid next bytes and
    ``first_child`` holds the state reached by the lowest one. ``piece_at`` maps a state to its
    piece id, or -1. ``fallback`` holds the byte fallback pieces for out-of-vocabulary characters.
    Scores are integers so that ties are exact. ``apart[a, b]`` is true if byte ``b`` starts a
    character and never follows byte ``a`` within a piece.
    """

    branches: np.ndarray
    first_child: np.ndarray
    piece_at: np.ndarray
    fallback: np.ndarray
    scores: np.ndarray
    apart: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[bytes, int], fallback: Sequence[int], scores: np.ndarray
    ) -> Trie:
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_state = {
            prefix: state for state, prefix in enumerate(sorted_prefixes)
        }
        has_transition = np.zeros(256 * len(sorted_prefixes), bool)
        has_transition[
            [
                256 * prefix_to_state[prefix[:-1]] + prefix[-1]
                for prefix in sorted_prefixes[1:]
            ]
        ] = True
        branches = np.packbits(has_transition, bitorder="little").view("<u8")
        first_child = 1 + lengths_to_offsets(np.bitwise_count(branches))
        piece_at = np.array(
            [pieces.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )
        is_boundary = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            is_boundary[pair] = False
        return cls(
            branches,
            first_child,
            piece_at,
            np.array(fallback, np.int32),
            scores,
            is_boundary,
        )

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word, at boundaries that no piece can span."""
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self.apart[data[:-1], data[1:]]
        return is_word_start

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by its next byte, returning 0 where there is no transition."""
        bitmap_idx = 4 * states + (next_bytes >> 6)
        bit = np.uint64(1) << (next_bytes & 63)
        branches = self.branches[bitmap_idx]
        child = self.first_child[bitmap_idx] + np.bitwise_count(branches & (bit - 1))
        return child * (branches & bit > 0)


class Lattice:
    """Lattices for a batch of words. Node ``i`` follows byte ``i``; edges are sorted by end node."""

    def __init__(self, words: pa.Array, trie: Trie) -> None:
        data, self._offsets = get_bytes_and_offsets(words)
        self._word = offsets_to_parent_indices(self._offsets)
        start, end, self._piece = _find_edges(data, self._offsets[1:][self._word], trie)
        # All words share one extra start node, indexed after all other nodes.
        self._origin = len(data)
        self._source = np.where(
            start == self._offsets[self._word[start]], self._origin, start - 1
        )
        self._first_edge = lengths_to_offsets(np.bincount(end, minlength=len(data)))
        self._gain = trie.scores[self._piece]
        self._viterbi()
        end_nodes = self._offsets[1:] - 1
        self.best_scores, self.regrets = self._best[end_nodes], self._regret[end_nodes]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of each word's best path, and the per-word offsets."""
        on_path = np.zeros(self._origin, bool)
        nodes = self._offsets[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source[self._best_edge[nodes]]
            nodes = nodes[nodes != self._origin]
        return (
            self._piece[self._best_edge[on_path]],
            lengths_to_offsets(on_path)[self._offsets],
        )

    def paths(self, word_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the loss and per-word pieces of every path through a word sequence, best first.

        Each queue entry is a partial path from a node to the end. Its loss relative to the best
        path is exact, because the forward score gives its best completion. Ties are broken in LIFO
        order, so tied paths are explored depth-first rather than breadth-first.
        """
        tiebreaker = count(0, -1)
        queue = [(0, next(tiebreaker), len(word_ids), self._origin, None)]
        while queue:
            loss, _, position, node, tail = heapq.heappop(queue)
            if node == self._origin:
                if not position:
                    yield loss, _backtrack(tail, len(word_ids))
                    continue
                position -= 1
                node = self._offsets[word_ids[position] + 1] - 1
            edges = slice(self._first_edge[node], self._first_edge[node + 1])
            edge_columns = (
                values[edges].tolist()
                for values in (self._detour, self._source, self._piece)
            )
            for edge_loss, source, piece in zip(*edge_columns):
                new_tail = (position, piece, tail)
                heapq.heappush(
                    queue,
                    (loss + edge_loss, next(tiebreaker), position, source, new_tail),
                )

    def _viterbi(self) -> None:
        """Compute each node's best score and regret, vectorised across all words."""
        self._best = np.zeros(self._origin + 1, np.int64)
        self._regret = np.full(self._origin + 1, _NO_RUNNER_UP)
        self._best_edge = np.zeros(self._origin, np.int64)
        self._detour = np.zeros(len(self._piece), np.int64)
        in_degree = np.diff(self._first_edge)
        reachable = np.flatnonzero(in_degree)
        depth = reachable - self._offsets[self._word[reachable]]
        order = np.argsort(depth, kind="stable")
        for nodes in np.split(
            reachable[order], np.flatnonzero(np.diff(depth[order])) + 1
        ):
            degrees = in_degree[nodes]
            edges = ranges_to_indices(self._first_edge[nodes], degrees)
            starts = lengths_to_offsets(degrees)[:-1]
            scores = self._best[self._source[edges]] + self._gain[edges]
            self._best[nodes] = np.maximum.reduceat(scores, starts)
            edge_losses = self._detour[edges] = (
                np.repeat(self._best[nodes], degrees) - scores
            )
            best_edges = self._best_edge[nodes] = np.maximum.reduceat(
                edges * (edge_losses == 0), starts
            )
            edge_losses[edges == np.repeat(best_edges, degrees)] = self._regret[
                self._source[best_edges]
            ]
            self._regret[nodes] = np.minimum.reduceat(edge_losses, starts)


class Segmenter:
    """Finds the best segmentations of texts built from a given vocabulary of distinct words."""

    def __init__(self, vocabulary: pa.Array, trie: Trie) -> None:
        self._trie = trie
        paths, scores, regrets = [], [], []
        for chunk in slice_by_bytes(vocabulary, _LATTICE_BYTES) or [slice(0)]:
            lattice = Lattice(vocabulary[chunk], trie)
            paths.append(to_binary_array(*lattice.best_paths()))
            scores.append(lattice.best_scores)
            regrets.append(lattice.regrets)
        self._paths = pa.concat_arrays(paths)
        self._scores = np.concatenate(scores)
        _, self._regret_ranks = np.unique(np.concatenate(regrets), return_inverse=True)

    def n_best(
        self, texts: TokenizedTexts, n: int
    ) -> Iterator[list[tuple[int, np.ndarray]]]:
        """Yield the scores and piece ids of up to ``n`` best paths for each text."""
        best_pieces, offsets = get_bytes_and_offsets(self._paths.take(texts.codes))
        best_pieces, offsets = best_pieces.view(np.int32), offsets // 4
        scores = np.diff(
            lengths_to_offsets(self._scores[texts.codes])[texts.offsets]
        ).tolist()
        # Composite sort key: regret rank in the high 32 bits, position in the low 32 bits.
        sort_keys = self._regret_ranks[texts.codes] << 32 | np.arange(len(texts.codes))
        search_positions = [
            np.sort(
                (np.partition(keys, n - 1)[: n - 1] if len(keys) >= n else keys)
                & 0xFFFFFFFF
            )
            for keys in np.split(sort_keys, texts.offsets[1:-1])
        ]
        lattice = Lattice(
            texts.vocabulary.take(texts.codes[np.concatenate(search_positions)]),
            self._trie,
        )
        word_ids = count()
        for score, positions, (first, end) in zip(
            scores, search_positions, pairwise(texts.offsets)
        ):
            fixed_ranges = zip(
                offsets[[first, *positions + 1]], offsets[[*positions, end]]
            )
            fixed_segments = [best_pieces[start:stop] for start, stop in fixed_ranges]
            top_paths = islice(lattice.paths([*islice(word_ids, len(positions))]), n)
            yield [
                (score - loss, _interleave(fixed_segments, word_pieces))
                for loss, word_pieces in top_paths
            ]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _find_edges(data: np.ndarray, word_end: np.ndarray, trie: Trie) -> list[np.ndarray]:
    """Return the first byte, last byte and piece id of each in-word match, sorted by last byte."""
    is_char_start = _is_utf8_start_byte(data)
    char_idx = is_char_start.cumsum()
    has_piece = np.zeros(len(data) + 1, bool)
    start = end = np.flatnonzero(is_char_start)
    edges, state = [], np.zeros(len(start), np.int64)
    while len(start):
        state = trie.follow(state, data[end])
        matched = np.flatnonzero(trie.piece_at[state] >= 0)
        first, last = start[matched], end[matched]
        edges.append((first, last, trie.piece_at[state[matched]]))
        has_piece[char_idx[first][char_idx[first] == char_idx[last]]] = True
        active = np.flatnonzero((state > 0) & (end + 1 < word_end[start]))
        start = start[active]
        end = end[active] + 1
        state = state[active]
    oov_positions = np.flatnonzero(~has_piece[char_idx])
    edges.append((oov_positions, oov_positions, trie.fallback[data[oov_positions]]))
    columns = [np.concatenate(column) for column in zip(*edges)]
    order = np.argsort(columns[1], kind="stable")
    return [column[order] for column in columns]


def _backtrack(tail: tuple | None, num_words: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(num_words)]
    while tail:
        position, piece, tail = tail
        pieces[position].append(piece)
    return pieces


def _interleave(
    fixed_segments: list[np.ndarray], word_pieces: list[list[int]]
) -> np.ndarray:
    parts = [part for pair in zip(fixed_segments, word_pieces) for part in pair]
    return np.concatenate([*parts, fixed_segments[-1]], dtype=np.int32)
