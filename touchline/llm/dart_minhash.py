"""DartMinHash (Christiani, 2020): MinHash signatures for estimating weighted Jaccard similarity.

For each element, a hash-seeded Poisson process generates points ("darts") in the weight-rank plane.
A set contains the darts that fall within its weight for that element. Each dart is assigned to one
signature coordinate, which keeps the lowest-ranked dart that the set contains.
Two sets agree on a coordinate if and only if the lowest-ranked dart in their union is also in their
intersection, so the collision probability equals their weighted Jaccard similarity. Filling ``k``
coordinates takes about ``k log k`` darts, whereas classic MinHash hashes every element ``k`` times.
"""

import math
from typing import NamedTuple

import numpy as np

from touchline.llm.ragged import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_parent_indices_and_positions,
    get_parent_indices,
    mix64,
    sum_segments,
)
from touchline.llm.texts import hash_ngrams

_SHINGLE_BITS = 52
_RANK_FRACTION_BITS = 40
_NO_DART = np.iinfo(np.uint64).max

# Inverse CDF of Poisson(1): maps 16 random bits to the number of darts in a unit cell.
_DART_COUNT_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Sparse sets of hashed elements with positive integer weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def strips(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for each strip (one unit of an element's weight) and the total weight of each set.

        The number of strips shared by two sets equals the sum of their element-wise minimum weights.
        """
        element_idx, unit_idx = get_parent_indices_and_positions(self.weights)
        return mix64(
            self.elements[element_idx] + unit_idx.view(np.uint64) * GOLDEN_GAMMA
        ), sum_segments(self.weights, self.offsets)


def shingle_counts(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> WeightedSets:
    """Return each document's word shingles, weighted by frequency. A document shorter than ``shingle_size`` is one shingle.

    All documents are counted in a single sort, which supports at most 4,096 documents per call.
    """
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[np.arange(len(words)) + get_parent_indices(lengths) * shingle_size] = words

    doc_idx, positions = get_parent_indices_and_positions(
        np.maximum(lengths - shingle_size + 1, 1)
    )
    shingles = hash_ngrams(padded, shingle_size)[
        padded_offsets[doc_idx] + positions
    ] >> (64 - _SHINGLE_BITS)
    keys, counts = np.unique(
        doc_idx.view(np.uint64) << _SHINGLE_BITS | shingles, return_counts=True
    )
    shingles_per_doc = np.bincount(
        (keys >> _SHINGLE_BITS).view(np.int64), minlength=len(lengths)
    )
    return WeightedSets(
        keys & ((1 << _SHINGLE_BITS) - 1), counts, lengths_to_offsets(shingles_per_doc)
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` coordinates for each non-empty set. Darts are identified by their rank.

    The weight-rank plane is divided into unit cells. Each iteration scans enough additional ranks to yield
    the target number of darts in expectation, for the sets that still have an empty coordinate.
    """
    strips, total_weights = sets.strips()
    set_idx = get_parent_indices(total_weights)
    signatures = np.full((len(total_weights), size), _NO_DART)
    rank_offsets = np.zeros(len(total_weights), np.int64)
    target_darts = size * max(math.log(size) - 0.5, 1)
    while len(strips):
        num_ranks = np.ceil(target_darts / np.maximum(total_weights, 1)).astype(
            np.int64
        )
        strip_idx, rank_idx = get_parent_indices_and_positions(num_ranks[set_idx])
        cell_set_idx = set_idx[strip_idx]
        ranks = (rank_offsets[cell_set_idx] + rank_idx).view(np.uint64)
        cell_hashes = mix64(strips[strip_idx] + ranks)

        cell_idx, dart_idx = get_parent_indices_and_positions(
            _DART_COUNT_LOOKUP[(cell_hashes >> 48).view(np.int64)]
        )
        dart_hashes = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
        coordinates = (
            (dart_hashes >> _RANK_FRACTION_BITS) * size >> (64 - _RANK_FRACTION_BITS)
        ).view(np.int64)
        exact_ranks = (ranks << _RANK_FRACTION_BITS)[cell_idx] | dart_hashes & (
            (1 << _RANK_FRACTION_BITS) - 1
        )
        np.minimum.at(
            signatures.reshape(-1),
            (cell_set_idx * size)[cell_idx] + coordinates,
            exact_ranks,
        )

        is_active = (signatures == _NO_DART).any(axis=1)[set_idx]
        strips = strips[is_active]
        set_idx = set_idx[is_active]
        rank_offsets = rank_offsets + num_ranks
        target_darts = size
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per signature and band. Each band is hashed with a different seed."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, coordinate])
    return keys.view(np.int64)
