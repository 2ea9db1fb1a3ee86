"""Subword segmentation lattices over a fixed vocabulary, marginalized with the forward algorithm."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

# Longer runs without whitespace are split into independently scored segments, so no piece spans two segments.
MAX_SEGMENT_BYTES = 256
SEPARATOR = b"\n"


class PieceTrie:
    """A trie of subword pieces. Every single byte is included as a piece, so every word has a segmentation."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = (bytes([code]) for code in range(256))
        self.pieces = sorted(
            piece
            for piece in {*pieces, *single_bytes}
            if piece and SEPARATOR not in piece
        )
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        # Transitions are encoded as node * 256 + byte. The transition at index i leads to node i + 1.
        self.steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(self, data: np.ndarray) -> np.ndarray:
        """Return the start, end and piece id of every match in ``data``, which must end with the separator."""
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self.steps.get_indexer(nodes * 256 + data[starts + length]) + 1
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
            piece_ids = self.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                np.stack(
                    [starts[terminal], starts[terminal] + length, piece_ids[terminal]]
                )
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Each word is prefixed with a space, as byte-level tokenizer vocabularies expect.
    """

    def __init__(self, pieces: PieceTrie, words: Sequence[bytes]):
        prefixed = [b" " + word for word in words]
        segments = [
            word[pos : pos + MAX_SEGMENT_BYTES]
            for word in prefixed
            for pos in range(0, len(word), MAX_SEGMENT_BYTES)
        ]
        segments_per_word = -(
            -np.fromiter(map(len, prefixed), np.int64) // MAX_SEGMENT_BYTES
        )
        self.word_of = np.repeat(np.arange(len(words)), segments_per_word)
        data = np.frombuffer(SEPARATOR.join([*segments, b""]), np.uint8)
        self.last = np.flatnonzero(data == SEPARATOR[0])
        self.first = np.append(0, self.last[:-1] + 1)
        self.start, self.end, self.piece = pieces.occurrences(data)
        self.stretch = np.repeat(np.arange(len(segments)), self.last - self.first + 1)[
            self.start
        ]

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from its segment's origin, vectorized across segments."""
        num_nodes = self.last[-1] + 1
        distance = np.abs(target - origin[self.stretch])
        order = np.argsort(distance.astype(np.uint16), kind="stable")
        source = source[order]
        target = target[order]
        weights = weights.take(order, axis=0)
        # Edges are ordered by length within each distance. Those with equal distance and length have distinct targets.
        is_boundary = (np.diff(distance[order]) != 0) | (np.diff(target - source) != 0)
        log_sums = np.zeros((num_nodes, weights.shape[1]), weights.dtype)
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(order)]
        ):
            edges = slice(start, stop)
            scores = log_sums.take(source[edges], axis=0) + weights[edges]
            if abs(target[start] - source[start]) > 1:
                previous_scores = log_sums.take(target[edges], axis=0)
                scores = np.maximum(scores, previous_scores) + np.log(
                    1 + np.exp(-np.abs(scores - previous_scores))
                )
            log_sums[target[edges]] = scores
        return log_sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over segmentations, per column of piece log probabilities."""
        forward = self._sweep(
            self.start, self.end, self.first, log_probabilities.take(self.piece, axis=0)
        )
        return np.stack(
            [np.bincount(self.word_of, column) for column in forward[self.last].T],
            axis=1,
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per column, where word ``i`` occurs ``counts[i]`` times in ``columns[i]``."""
        word_ids = self.word_of[self.stretch]
        flat_indices = self.piece * log_probabilities.shape[1] + columns[word_ids]
        weights = log_probabilities.ravel()[flat_indices]
        forward = self._sweep(self.start, self.end, self.first, weights[:, None])[:, 0]
        backward = self._sweep(self.end, self.start, self.last, weights[:, None])[:, 0]
        posteriors = np.exp(
            forward[self.start]
            + weights
            + backward[self.end]
            - forward[self.last][self.stretch]
        )
        return np.bincount(
            flat_indices, posteriors * counts[word_ids], log_probabilities.size
        ).reshape(log_probabilities.shape)
