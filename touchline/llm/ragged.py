"""Ragged array helpers. Sequences are stored in one flat NumPy array, with sequence i starting at ``offsets[i]``."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_parent_indices_and_positions(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence, both zero-based."""
    parent_indices = get_parent_indices(lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most the size of their first item."""
    boundaries = [
        0,
        *(
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        ).tolist(),
        len(sizes),
    ]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    ]
