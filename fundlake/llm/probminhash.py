"""ProbMinHash signatures and exact probability Jaccard similarity of weighted word shingles.

Based on Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020). Each shingle generates a Poisson process whose rate is its weight. Every
arrival is assigned to a random signature component, which keeps the shingle with the earliest
arrival. The per-component collision probability of two texts equals their probability Jaccard
similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundlake.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges_to_indices,
    split_words,
    hash_words,
)
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SIGNATURE_BYTE_MASK = np.uint64(0xFF)
# Prevents floating-point error from dropping a pair that is exactly at the threshold.
TOLERANCE = 1e-9


class ShingleCounts(NamedTuple):
    """The distinct shingle hashes of each text in ascending order, with their counts."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shingle_hashes: pa.Array) -> ShingleCounts:
        """Build per-text shingle counts from the output of ``hash_shingles``."""
        content, offsets = get_bytes_and_offsets(shingle_hashes)
        hashes = content.view("<u8")
        offsets = offsets // 8
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
        )

    def shares(self) -> np.ndarray:
        """Return the weights normalised to sum to 1 within each text."""
        return (
            self.weights
            / np.add.reduceat(self.weights, self.offsets[:-1])[
                offsets_to_parent_indices(self.offsets)
            ]
        )


def hash_shingles(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the sorted 64-bit hashes of each text's lower-cased word shingles, packed as bytes.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    words = split_words(texts)
    word_hashes = hash_words(words.vocabulary).view(np.uint64)
    # Zero-pad each text so that shingles do not cross text boundaries.
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges_to_indices(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - shingle_size + 1, 1)
    hashes = mix64(rolling_hashes[ranges_to_indices(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    return to_binary_array(hashes, offsets)


def compute_signatures(shingles: ShingleCounts, num_components: int) -> np.ndarray:
    """Compute one signature per text, with a one-byte tag of each component's earliest arrival.

    Sampling is vectorised across shingles. A shingle is pruned once its arrival time exceeds the
    largest component minimum of its text, since it can no longer update any component. A text with
    ``n`` shingles needs about ``n + num_components * log(num_components)`` draws.
    """
    min_times = np.full((len(shingles.offsets) - 1, num_components), np.inf)
    # Positive floats sort like their bit patterns, so one minimum tracks a time and a low-byte tag.
    tagged_times = min_times.reshape(-1).view(np.uint64)
    keys = shingles.keys
    weights = shingles.weights
    text_idx = offsets_to_parent_indices(shingles.offsets)
    last_times, num_draws = np.zeros(len(keys)), 0
    while len(keys):
        draw_idx = np.arange(
            num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64
        )[:, None]
        num_draws += len(draw_idx)
        bits = mix64(keys + draw_idx * GOLDEN_RATIO_64)
        interarrival_times = (
            -np.log(((bits >> 32).astype(np.int64) + 0.5) / 2**32) / weights
        )
        times = last_times + interarrival_times.cumsum(axis=0)
        component = (((bits >> 8) & 0xFFFFFF) * num_components >> 24).astype(np.int64)
        arrivals = (
            times.view(np.uint64) & ~_SIGNATURE_BYTE_MASK | bits & _SIGNATURE_BYTE_MASK
        )
        np.minimum.at(
            tagged_times,
            (text_idx * num_components + component).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(times[-1] <= min_times.max(axis=1)[text_idx])
        keys = keys[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1, active]
    return (
        (tagged_times & _SIGNATURE_BYTE_MASK).astype(np.uint8).reshape(min_times.shape)
    )


class SimilarityVerifier:
    """Verifies candidate pairs using exact probability Jaccard similarity."""

    def __init__(self, shingles: ShingleCounts) -> None:
        vocabulary, self._codes = np.unique(shingles.keys, return_inverse=True)
        self._starts = shingles.offsets[:-1]
        self._lengths = np.diff(shingles.offsets)
        self._shares = shingles.shares()
        self._scratch = np.zeros(len(vocabulary))

    def similar(
        self,
        query_idx: int,
        candidates: np.ndarray,
        threshold: float,
        groups: np.ndarray,
    ) -> dict[int, float]:
        """Map each group's first candidate that meets ``threshold`` to its similarity to the query.

        Treating all shared shingles as one gives an upper bound on the similarity, which is exact
        if no shingle repeats. This bound prunes most pairs before the exact computation.
        """
        query_span = slice(
            self._starts[query_idx], self._starts[query_idx] + self._lengths[query_idx]
        )
        indices = ranges_to_indices(self._starts[candidates], self._lengths[candidates])
        offsets = lengths_to_offsets(self._lengths[candidates])
        self._scratch[self._codes[query_span]] = self._shares[query_span]
        query_probs = self._scratch[self._codes[indices]]
        candidate_probs = self._shares[indices]
        self._scratch[self._codes[query_span]] = 0
        query_overlap = np.add.reduceat(query_probs, offsets[:-1])
        candidate_overlap = np.add.reduceat(
            candidate_probs * (query_probs > 0), offsets[:-1]
        )
        product = query_overlap * candidate_overlap
        cutoff = threshold - TOLERANCE
        matches = {}
        for i in np.flatnonzero(
            product > cutoff * (query_overlap + candidate_overlap - product)
        ):
            span = slice(offsets[i], offsets[i + 1])
            group = int(groups[i])
            if group not in matches:
                if (
                    similarity := probability_jaccard(
                        query_probs[span], candidate_probs[span]
                    )
                ) >= cutoff:
                    matches[group] = int(candidates[i]), min(similarity, 1.0)
        return dict(matches.values())


def probability_jaccard(p: np.ndarray, q: np.ndarray) -> float:
    """Compute the sum of ``1 / sum(max(p / p[i], q / q[i]))`` over shared elements ``i``.

    ``q`` is a complete distribution with no zeros, and ``p`` holds another distribution's
    probabilities for the same elements. After sorting by ``p / q``, each inner sum reduces to a
    prefix sum of one distribution plus the remaining mass of the other.
    """
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    p_suffix = 1 - (p.cumsum() - p)
    q_prefix = q.cumsum() - q
    return float((p * q / (p_suffix * q + q_prefix * p)).sum())
