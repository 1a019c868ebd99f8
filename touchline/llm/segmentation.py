"""Subword segmentation lattices for a fixed vocabulary, with forward-backward sums over all segmentations."""

import base64
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd

from touchline.errors import MissingInputError
from touchline.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices_and_positions,
    sum_segments,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Longer words are scored in parts of this length to limit the number of vectorized steps.
PART_BYTES = 256


class Vocabulary:
    """A trie of byte-string tokens. Every single byte is a token, so any text has at least one segmentation."""

    def __init__(self, tokens: Iterable[bytes]):
        tokens = sorted({*tokens, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes, transitions = {b"": 0}, []
        for token in tokens:
            for length in range(1, len(token) + 1):
                if token[:length] not in nodes:
                    transitions.append(
                        nodes[token[: length - 1]] << 8 | token[length - 1]
                    )
                    nodes[token[:length]] = len(transitions)
        self.size = len(tokens)
        self._steps = pd.Index(transitions)
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[token] for token in tokens]] = np.arange(self.size)

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance one byte and return the child nodes (0 if none) and the ids of tokens ending there (-1 if none)."""
        child_nodes = self._steps.get_indexer(nodes << 8 | next_bytes) + 1
        return child_nodes, self._piece_at[child_nodes]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a vocabulary file, or set TOKENIZER_DIR")
    ranks_path = Path(path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    return Vocabulary(
        base64.b64decode(line.split()[0])
        for line in ranks_path.read_bytes().splitlines()
        if line
    )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching token.

    Edges are grouped by start position within the word and by length. No two edges in a group share
    a node, so each group is processed in one vectorized step across all words.
    """

    def __init__(
        self, vocabulary: Vocabulary, content: np.ndarray, offsets: np.ndarray
    ):
        word_lengths = np.diff(offsets)
        parts_per_word = -(-word_lengths // PART_BYTES)
        word_indices, part_positions = get_parent_indices_and_positions(parts_per_word)
        part_lengths = np.minimum(
            word_lengths[word_indices] - part_positions * PART_BYTES, PART_BYTES
        )
        part_indices, byte_positions = get_parent_indices_and_positions(part_lengths)
        remaining_bytes = part_lengths[part_indices] - byte_positions

        node_offsets = lengths_to_offsets(part_lengths + 1)
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        self._nodes = node_offsets[-1]
        self._word_of_part = word_indices
        self._parts_of_words = lengths_to_offsets(parts_per_word)

        edge_groups, length = {}, 0
        starts = np.argsort(byte_positions.astype(np.uint16), kind="stable")
        trie_nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            trie_nodes, token_ids = vocabulary.follow(
                trie_nodes, content[starts + length]
            )
            length += 1
            match_starts, token_ids = starts[token_ids >= 0], token_ids[token_ids >= 0]
            sources, bounds = match_starts + part_indices[
                match_starts
            ], lengths_to_offsets(np.bincount(byte_positions[match_starts]))
            for pos in np.flatnonzero(np.diff(bounds)).tolist():
                edge_groups[pos, length] = (
                    sources[bounds[pos] : bounds[pos + 1]],
                    token_ids[bounds[pos] : bounds[pos + 1]],
                )
            can_extend = (trie_nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            trie_nodes = trie_nodes[can_extend]
        self._edges = [
            (sources, sources + length, token_ids)
            for (_, length), (sources, token_ids) in sorted(edge_groups.items())
        ]

    def _path_sums(
        self, log_probs: np.ndarray, start_nodes: np.ndarray, edges: Iterable[tuple]
    ) -> np.ndarray:
        log_sums = np.full((self._nodes, *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for sources, targets, token_ids in edges:
            incoming = log_sums.take(sources, axis=0) + log_probs.take(
                token_ids, axis=0
            )
            log_sums[targets] = np.logaddexp(log_sums.take(targets, axis=0), incoming)
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm to get each word's marginal log-likelihood per column of token log-probabilities."""
        return sum_segments(
            self._path_sums(log_probs, self._first, self._edges)[self._last],
            self._parts_of_words,
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Run forward-backward to get each token's expected count under one model, weighted by word counts."""
        log_alpha = self._path_sums(log_probs, self._first, self._edges)
        reversed_edges = (
            (targets, sources, token_ids)
            for sources, targets, token_ids in reversed(self._edges)
        )
        log_beta = self._path_sums(log_probs, self._last, reversed_edges)
        log_alpha += np.repeat(
            np.log(word_counts[self._word_of_part]) - log_alpha[self._last],
            self._last - self._first + 1,
        )
        sources, targets, token_ids = map(np.concatenate, zip(*self._edges))
        return np.bincount(
            token_ids,
            np.exp(log_alpha[sources] + log_probs[token_ids] + log_beta[targets]),
            len(log_probs),
        )
