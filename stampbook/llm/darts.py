"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element defines a region bounded in height by its weight and unbounded in rank. Darts are
hash-generated points of a Poisson process that all sets share. Each dart is assigned to one
signature coordinate, which keeps the lowest-ranked dart that hits the set. Two sets then match in
a coordinate with probability equal to their weighted Jaccard similarity. The cost is about
n + k log k for n elements and k coordinates, compared with n * k for classic MinHash.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stampbook.llm.words import (
    GOLDEN,
    SLICE_ROWS,
    mix_uint64,
    ranges,
    run_positions,
    run_starts,
    split_words,
    sum_runs,
    count_unique_values,
)

ELEMENT_BITS = 64 - SLICE_ROWS.bit_length()
# Poisson(1) CDF scaled to uint64. A unit cell gets one dart per threshold that its hash exceeds.
DART_THRESHOLDS = np.uint64(
    np.cumsum([2**64 / math.e / math.factorial(n) for n in range(14)])
)


class WeightedSets(NamedTuple):
    """`count` sets whose sorted `keys` pack a set index (high bits) and element hash (low bits)."""

    keys: np.ndarray
    weights: np.ndarray
    count: int

    def owners(self) -> np.ndarray:
        return (self.keys >> ELEMENT_BITS).view(np.int64)

    def elements(self) -> np.ndarray:
        return self.keys & (1 << ELEMENT_BITS) - 1

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners(), self.weights, self.count)

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners(), minlength=self.count)


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Build a weighted set of `width`-word shingles for each ASCII-lowercased text.

    A text shorter than `width` words yields one shingle. A shingle that occurs n times has weight
    1 + ln n, so repeats count but a heavily repeated line does not dominate the rest of the text.
    """
    if len(texts) > SLICE_ROWS:
        raise ValueError(
            f"Keys can number {SLICE_ROWS} texts at a time, not {len(texts)}."
        )
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.maximum(words.lengths, width)
    hashes = np.zeros(padded_lengths.sum(), np.uint64)
    hashes[ranges(run_starts(padded_lengths), words.lengths)] = words.hashes()
    rolling_hashes = hashes
    for offset in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN + hashes[offset:]
    counts = padded_lengths - width + 1
    shingles = (
        rolling_hashes[ranges(run_starts(padded_lengths), counts)] >> 64 - ELEMENT_BITS
    )
    set_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << ELEMENT_BITS, counts
    )
    keys, frequencies = count_unique_values(set_prefixes | shingles)
    return WeightedSets(keys, 1 + np.log(frequencies), len(texts))


def similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the weighted (row 0) and unweighted (row 1) Jaccard similarity of same-index sets."""
    idx = np.searchsorted(right.keys, left.keys).clip(max=len(right.keys) - 1)
    overlap = np.minimum(left.weights, right.weights[idx]) * (
        right.keys[idx] == left.keys
    )
    sizes = left.sizes()
    return _jaccard_similarities(
        overlap, sizes, left.totals() + right.totals(), sizes + right.sizes()
    )


def _jaccard_similarities(
    overlap: np.ndarray,
    run_lengths: np.ndarray,
    weight_sums: np.ndarray,
    size_sums: np.ndarray,
) -> np.ndarray:
    """Compute both similarities from each pair's overlap weights and combined weight and size."""
    intersection = np.stack(
        [sum_runs(overlap, run_lengths), sum_runs(overlap > 0, run_lengths)]
    )
    return intersection / (np.stack([weight_sums, size_sums]) - intersection)


class SetComparer:
    """Computes weighted and unweighted Jaccard similarity of one set to others in its batch."""

    def __init__(self, sets: WeightedSets):
        elements, self._codes = np.unique(sets.elements(), return_inverse=True)
        self._weights = sets.weights
        self._totals = sets.totals()
        self._sizes = sets.sizes()
        self._starts = run_starts(self._sizes)
        self._dense = np.zeros(len(elements))

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_slice = slice(
            self._starts[query], self._starts[query] + self._sizes[query]
        )
        candidate_idx = ranges(self._starts[candidates], self._sizes[candidates])
        self._dense[self._codes[query_slice]] = self._weights[query_slice]
        overlap = np.minimum(
            self._dense[self._codes[candidate_idx]], self._weights[candidate_idx]
        )
        self._dense[self._codes[query_slice]] = 0
        totals = self._totals[query] + self._totals[candidates]
        sizes = self._sizes[candidates]
        return _jaccard_similarities(overlap, sizes, totals, sizes + self._sizes[query])


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's signature: a fingerprint of the lowest-ranked dart per coordinate.

    Sets must not be empty. Regions are split into strips of unit height, and strips into unit
    cells along the rank axis. One pass scans enough cells to fill nearly every signature; sets
    with unfilled coordinates continue from there in the next pass.
    """
    strip_counts = np.ceil(sets.weights).astype(np.int64)
    levels = run_positions(strip_counts)
    seeds = mix_uint64(
        np.repeat(sets.elements(), strip_counts)
        | levels.view(np.uint64) << ELEMENT_BITS
    )
    heights = np.repeat(sets.weights, strip_counts) - levels
    set_ids = np.repeat(sets.owners(), strip_counts)
    rank_spans = np.ceil(
        num_hashes * (math.log(num_hashes) + 2) / sets.totals()
    ).astype(np.int64)

    missing = np.iinfo(np.uint64).max
    min_keys = np.full((sets.count, num_hashes), missing, np.uint64)
    pending, passes = np.arange(len(seeds)), 0
    while len(pending):
        lengths = rank_spans[set_ids[pending]]
        strip_idx = np.repeat(pending, lengths)
        ranks = ranges(passes * lengths, lengths)
        cell_idx, darts = _generate_darts(
            mix_uint64(seeds[strip_idx] + ranks.view(np.uint64))
        )
        strip_idx = strip_idx[cell_idx]
        # Dart bit layout, from high to low: rank within the cell, coordinate, height.
        is_hit = (darts & 0xFFFF) < heights[strip_idx] * 0x10000
        coordinate = ((darts >> 16 & 0xFFFF) * num_hashes >> 16).view(np.int64)
        rank_keys = np.where(
            is_hit, ranks[cell_idx].view(np.uint64) << 44 | darts >> 20, missing
        )
        np.minimum.at(
            min_keys.reshape(-1),
            set_ids[strip_idx] * num_hashes + coordinate,
            rank_keys,
        )
        pending = pending[(min_keys == missing).any(axis=1)[set_ids[pending]]]
        passes += 1
    return mix_uint64(min_keys)


def _generate_darts(cell_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and hash of every dart in the given cells."""
    active_cells = np.arange(len(cell_hashes))
    cell_indices, darts = [], []
    for dart_idx, threshold in enumerate(DART_THRESHOLDS):
        above_threshold = np.flatnonzero(cell_hashes > threshold)
        active_cells = active_cells[above_threshold]
        cell_hashes = cell_hashes[above_threshold]
        cell_indices.append(active_cells)
        darts.append(mix_uint64(cell_hashes + dart_idx))
    return np.concatenate(cell_indices), np.concatenate(darts)
