"""Approximate substring matching with a bounded number of word insertions, deletions and substitutions.

An item that allows ``k`` edits is split into ``k + 1`` pieces. By the pigeonhole principle, every match
contains at least one piece unchanged, so only the windows around exact piece matches need to be verified.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from touchline.llm.ragged import lengths_to_offsets, get_parent_indices_and_positions
from touchline.llm.texts import CodePoints, iter_chunks, hash_ngrams


def best_infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text (Myers, 1999).

    The current column of the edit-distance matrix is stored as two bit vectors: its positive and negative deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return CodePoints(texts).word_hashes(str.isalnum)


def _merge_windows(windows: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


class PieceIndex:
    """Index of tokenized items and their pieces, sorted by hash. Items shorter than ``min_words`` must match exactly."""

    def __init__(self, items: pa.Array, error_rate: float, min_words: int):
        words, offsets = zip(*(_words(chunk) for _, chunk in iter_chunks(items)))
        self._words = np.concatenate(words)
        self.lengths = np.concatenate([np.diff(bounds) for bounds in offsets])
        self._offsets = lengths_to_offsets(self.lengths)
        self._budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        self._budgets[self.lengths < min_words] = 0

        piece_counts = np.where(self.lengths > 0, self._budgets + 1, 0)
        item_idx, piece_idx = get_parent_indices_and_positions(piece_counts)
        start, stop = (
            (piece_idx + edge) * self.lengths[item_idx] // piece_counts[item_idx]
            for edge in (0, 1)
        )
        self._piece_lengths = np.unique(stop - start).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self._piece_lengths:
            length_mask = stop - start == length
            hashes[length_mask] = hash_ngrams(self._words, length)[
                (self._offsets[item_idx] + start)[length_mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item = item_idx[order]
        self._start = start[order]

        # Prefilter on the leading hash bits to reject most n-grams without a binary search.
        self._sieve_shift = 64 - (len(hashes).bit_length() + 5)
        self._sieve = np.zeros(1 << (64 - self._sieve_shift), bool)
        self._sieve[hashes >> self._sieve_shift] = True

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the candidate word ranges around exact piece matches, keyed by (text index, item index)."""
        windows = defaultdict(list)
        for length in self._piece_lengths:
            ngram_hashes = hash_ngrams(words, length)
            candidates = np.flatnonzero(
                self._sieve[(ngram_hashes >> self._sieve_shift).view(np.int64)]
            )
            lower, upper = (
                np.searchsorted(self._hashes, ngram_hashes[candidates], side)
                for side in ("left", "right")
            )
            candidate_idx, match_offset = get_parent_indices_and_positions(
                upper - lower
            )
            word_idx = candidates[candidate_idx]
            piece_idx = lower[candidate_idx] + match_offset
            text_idx = np.searchsorted(offsets, word_idx, "right") - 1
            item_idx = self._item[piece_idx]
            aligned_starts = word_idx - self._start[piece_idx]
            max_edits = self._budgets[item_idx]
            starts = np.maximum(aligned_starts - max_edits, offsets[text_idx])
            stops = np.minimum(
                aligned_starts + self.lengths[item_idx] + max_edits,
                offsets[text_idx + 1],
            )
            for key, window in zip(
                zip(text_idx.tolist(), item_idx.tolist()),
                zip(starts.tolist(), stops.tolist()),
            ):
                windows[key].append(window)
        return windows

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each match within the item's edit budget."""
        words, offsets = _words(texts)
        for (text_idx, item_idx), windows in self._windows(words, offsets).items():
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            distance = min(
                best_infix_distance(pattern, words[start:stop].tolist())
                for start, stop in _merge_windows(windows)
            )
            if distance <= self._budgets[item_idx]:
                yield text_idx, item_idx, distance
