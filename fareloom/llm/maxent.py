"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) * P(word | class, history)

Every factor is a softmax whose terms are an outcome's unigram probability times the exponential of its
summed feature weights for the history. With all weights zero, the model reduces to the unigram model.

Outcomes are split, in their given order, into ``WIDTH`` classes of roughly equal frequency, and each
class is split recursively until every leaf holds one outcome. Each softmax thus has ``WIDTH`` terms,
regardless of vocabulary size. Each word in a history is represented by the hash of all its bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from fareloom.llm.batches import Tokens

# Sixteen float32 weights fill one cache line.
WIDTH = 16
# Context lags for each feature template: a bigram, a trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, TEMPLATES))
TEXT_START = 0
SPARK_HASH_SEED = 42
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HALF_BITS = np.uint64(32)
HASH_ROWS = 16_384
ROWS_PER_ROOT_TOKEN = 8
CHUNK_TOKENS = 8192
CHUNK_ROWS = 2048
MAX_BUFFERED_CHOICES = 200_000

LEARNING_RATE = 0.35
PRIOR_STRENGTH = 3.0
WEIGHT_LIMIT = 8.0


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word, matching Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest,
        words.to_numpy(zero_copy_only=False),
        repeat(SPARK_HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def context_hashes(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Return each token's history. Row ``n - 1`` holds the hash of the word ``n`` positions earlier in the same text."""
    hashes32 = (hashes >> 32).astype(np.int32)
    history = np.full((CONTEXT_LENGTH, len(hashes32)), TEXT_START, np.int32)
    for lag, row in enumerate(history, 1):
        np.copyto(
            row[lag:], hashes32[:-lag], where=tokens.text[lag:] == tokens.text[:-lag]
        )
    return history


def hash_table_size(num_tokens: int) -> int:
    """Return the hash table size per template for the given training token count. The size has no upper bound."""
    return HASH_ROWS + ROWS_PER_ROOT_TOKEN * math.isqrt(num_tokens)


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a float32 copy with each row aligned to a cache line. NumPy's default alignment lets a row span two."""
    buffer = np.empty(table.size + WIDTH, np.float32)
    offset = -buffer.ctypes.data // buffer.itemsize % WIDTH
    aligned = buffer[offset : offset + table.size].reshape(table.shape)
    aligned[...] = table
    return aligned


def _features(history: np.ndarray) -> np.ndarray:
    """Hash the context words that each template selects for each token."""
    features = np.zeros((len(TEMPLATES), history.shape[1]), np.uint64)
    for feature, lags in zip(features, TEMPLATES):
        for lag in lags:
            feature ^= history[lag - 1].view(np.uint32)
            feature *= HASH_MULTIPLIER
            feature ^= feature >> HALF_BITS
    return features


def _build_class_tree(masses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the ``paths`` and ``shares`` of a ``MaxEnt`` from its outcome masses, which must be positive."""
    paths, priors, num_nodes = [], [], 0
    remaining = np.arange(len(masses))
    parents = np.zeros(len(masses), np.int64)
    while len(remaining):
        _, first, node, sizes = np.unique(
            parents, return_index=True, return_inverse=True, return_counts=True
        )
        probs = masses[remaining] / np.bincount(node, masses[remaining])[node]
        mass_buckets = (
            ((np.cumsum(probs) - probs / 2 - node) * WIDTH)
            .astype(np.int64)
            .clip(0, WIDTH - 1)
        )
        slots = node * WIDTH + np.where(
            sizes[node] <= WIDTH, np.arange(len(node)) - first[node], mass_buckets
        )
        paths.append(np.full(len(masses), -1, np.int32))
        paths[-1][remaining] = num_nodes * WIDTH + slots
        priors.append(np.bincount(slots, probs, len(sizes) * WIDTH).astype(np.float32))
        num_nodes += len(sizes)
        needs_split = np.bincount(slots)[slots] > 1
        remaining = remaining[needs_split]
        parents = slots[needs_split]
    return np.array(paths), np.concatenate(priors).reshape(-1, WIDTH)


@dataclass(frozen=True)
class MaxEnt:
    """A hierarchical softmax with one leaf per outcome.

    ``paths`` holds ``softmax * WIDTH + choice`` per level and outcome, or -1 below the outcome's leaf.
    ``shares`` holds one row of unigram priors per softmax. ``weights`` holds one table per template, in
    which each (feature, softmax) pair hashes to a row of ``WIDTH`` weights. Each instance makes its own
    copy of ``shares`` and ``weights``.
    """

    paths: np.ndarray
    shares: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        for name in ("shares", "weights"):
            object.__setattr__(self, name, _cache_aligned_copy(getattr(self, name)))

    def __reduce__(self) -> tuple:
        return MaxEnt, (self.paths, self.shares, self.weights)

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_rows: int) -> "MaxEnt":
        return cls.with_weights(
            masses, np.zeros((len(TEMPLATES), hash_rows, WIDTH), np.float32)
        )

    @classmethod
    def with_weights(cls, masses: np.ndarray, weights: np.ndarray) -> "MaxEnt":
        return cls(
            *_build_class_tree(masses + 1e-12),
            weights.reshape(len(TEMPLATES), -1, WIDTH),
        )

    def _choices(
        self, history: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token positions, weight rows, ``paths`` entries and unnormalized probabilities per chunk and level."""
        for start in range(0, len(outcomes), CHUNK_TOKENS):
            features = _features(history[:, start : start + CHUNK_TOKENS])
            positions = start + np.arange(features.shape[1])
            for level in self.paths:
                slots = level.take(outcomes.take(positions))
                if slots.min() < 0:
                    active = np.flatnonzero(slots >= 0)
                    if not len(active):
                        break
                    positions, slots, features = (
                        array.take(active, axis=-1)
                        for array in (positions, slots, features)
                    )
                softmax_ids = (slots // WIDTH).astype(np.int64)
                rows = self._rows(features, softmax_ids)
                scores = self.weights[0].take(rows[0], axis=0)
                for table, row in zip(self.weights[1:], rows[1:]):
                    scores += table.take(row, axis=0)
                np.exp(scores, out=scores)
                scores *= self.shares.take(softmax_ids, axis=0)
                yield positions, rows, slots, scores

    def _rows(self, features: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        """Hash each (feature, softmax) pair to a weight row index, per template and token."""
        rows = features ^ softmax_ids.view(np.uint64) * HASH_MULTIPLIER
        for factor in (HASH_MULTIPLIER, np.uint64(self.weights.shape[1])):
            rows *= factor
            rows >>= HALF_BITS
        return rows.view(np.int64)

    def lifts(self, history: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of conditional to unigram probability for each token's outcome."""
        lifts = np.zeros(len(outcomes))
        for positions, _, slots, scores in self._choices(history, outcomes):
            target_scores = scores.take(
                np.arange(0, scores.size, WIDTH) + (slots & (WIDTH - 1))
            )
            level_lifts = np.log10(
                target_scores / self.shares.take(slots) / np.einsum("ij->i", scores)
            )
            np.add.at(lifts, positions, level_lifts.astype(float))
        return lifts

    def _chances(
        self, history: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield weight rows, choices and probabilities for up to ``MAX_BUFFERED_CHOICES`` softmaxes at a time.

        The buffers are reused between yields. The probabilities have one row per pair of adjacent softmax
        terms, viewed as one complex number so that both can be accumulated in a single addition.
        """
        rows = np.empty((len(TEMPLATES), MAX_BUFFERED_CHOICES), np.int64)
        choices = np.empty(MAX_BUFFERED_CHOICES, np.int8)
        probs = np.empty((WIDTH // 2, MAX_BUFFERED_CHOICES), np.complex64)
        num_buffered = 0
        for _, chunk_rows, slots, scores in self._choices(history, outcomes):
            if num_buffered + len(slots) > MAX_BUFFERED_CHOICES:
                yield rows[:, :num_buffered], choices[:num_buffered], probs[
                    :, :num_buffered
                ]
                num_buffered = 0
            scores /= np.einsum("ij->i", scores)[:, None]
            span = slice(num_buffered, num_buffered + len(slots))
            rows[:, span], choices[span], probs[:, span] = (
                chunk_rows,
                slots & (WIDTH - 1),
                scores.view(np.complex64).T,
            )
            num_buffered = span.stop
        yield rows[:, :num_buffered], choices[:num_buffered], probs[:, :num_buffered]

    def _feature_counts(
        self, history: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield observed and expected feature counts per template. Their difference is the log-likelihood gradient.

        Expected counts are accumulated column by column, because a column fits in the CPU cache and a full table does not.
        """
        observed = np.zeros((len(TEMPLATES), self.weights[0].size), np.float32)
        expected = np.zeros(
            (len(TEMPLATES), WIDTH // 2, self.weights.shape[1]), np.complex64
        )
        for rows, choices, probs in self._chances(history, outcomes):
            for observed_counts, expected_columns, row in zip(observed, expected, rows):
                np.add.at(observed_counts, row * WIDTH + choices, np.float32(1))
                for column, column_probs in zip(expected_columns, probs):
                    np.add.at(column, row, column_probs)
        for observed_counts, expected_columns in zip(observed, expected):
            yield observed_counts.reshape(-1, WIDTH), expected_columns.T.copy().view(
                np.float32
            )

    def _step(
        self, history: np.ndarray, outcomes: np.ndarray, curvatures: np.ndarray
    ) -> None:
        counts = self._feature_counts(history, outcomes)
        for *arrays, template_counts in zip(self.weights, curvatures, counts):
            for start in range(0, len(arrays[0]), CHUNK_ROWS):
                table, curvature, observed, expected = (
                    array[start : start + CHUNK_ROWS]
                    for array in (*arrays, *template_counts)
                )
                table += LEARNING_RATE * np.log(
                    (observed + curvature) / (expected + curvature)
                )
                np.clip(table, -WEIGHT_LIMIT, WEIGHT_LIMIT, out=table)
                curvature += LEARNING_RATE * np.minimum(observed, expected)

    def learn(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """Take one in-place gradient step per batch of histories and outcomes, and return the number of tokens.

        Each step is the gradient divided by the accumulated curvature. Computing it as a log ratio, as in
        iterative scaling, prevents a text that repeats one word from causing an excessive weight update.
        """
        curvatures = np.full_like(self.weights, PRIOR_STRENGTH)
        num_tokens = 0
        for history, outcomes in batches:
            self._step(history, outcomes, curvatures)
            num_tokens += len(outcomes)
        return num_tokens
