"""Two boosted classifiers over binned features, fitted on a bounded sample and applied inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

BINS = 64
L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Half of the edges part equal numbers of rows. The others are evenly spaced, so wide gaps get some too."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return (distinct[1:] + distinct[:-1]) / 2
    steps = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, steps), distinct[0] + steps * np.ptp(distinct)
    )


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """The bin numbers, with a row per feature and a column per example."""
    return np.stack(
        [
            np.searchsorted(cuts, values).astype(np.uint8)
            for cuts, values in zip(edges, features.T)
        ]
    )


def _split_gains(sums: np.ndarray, axes: Sequence[int]) -> np.ndarray:
    """The gain of every way to cut a histogram once along each axis. It holds gradients and, second, curvatures."""
    parts = [sums]
    for axis in axes:
        below = [np.delete(part.cumsum(axis), -1, axis) for part in parts]
        parts = [
            *below,
            *(
                part.sum(axis, keepdims=True) - lower
                for part, lower in zip(parts, below)
            ),
        ]
    return sum(gradient**2 / (curvature + L2_PENALTY) for gradient, curvature in parts)


def _histogram(
    cells: np.ndarray, shape: Sequence[int], labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    chance = sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, np.prod(shape))
        for weights in (labels - chance, chance * (1 - chance))
    ]
    return np.reshape(sums, (2, *shape))


def _fit_tree_table(sums: np.ndarray, depth: int) -> np.ndarray:
    """The Newton step of a shallow tree, written out for every cell of the histogram that it was fitted to."""
    shape = sums.shape[1:]
    if depth == 0 or min(shape) < 2:
        return np.full(shape, sums[0].sum() / (sums[1].sum() + L2_PENALTY))
    gains = _split_gains(sums, range(1, sums.ndim))
    # Cuts through empty bins tie; the middle one leaves the widest margin.
    best = np.argwhere(gains >= gains.max() - 1e-12)
    table = np.empty(shape)
    for part in product(
        *((slice(None, cut + 1), slice(cut + 1, None)) for cut in best[len(best) // 2])
    ):
        table[part] = _fit_tree_table(sums[:, *part], depth - 1)
    return table


@dataclass(frozen=True)
class AdditiveModel:
    """Log odds as a sum of lookup tables: one for each feature, and one for each of a few pairs.

    ``tables`` maps a tuple of feature numbers to an array that is indexed by their bins, so every
    contribution can be read off (Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
    """

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        total = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            total += table[*bins[list(term)]]
        return total

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        cycles: int = 60,
        pairs: int = 8,
        rate: float = 0.05,
    ) -> "AdditiveModel":
        """Boost the single features, then the pairs whose four quadrants explain most of what is left.

        Each cycle gives every term one shallow tree and a small step, so their order hardly matters.
        """
        model = cls(
            [_bin_edges(values) for values in features.T], _prior_log_odds(labels), {}
        )
        bins = _bin_features(features, model.edges)
        log_odds = np.full(len(labels), model.intercept)

        def grid(term: tuple[int, ...]) -> tuple[np.ndarray, list[int]]:
            shape = [len(model.edges[feature]) + 1 for feature in term]
            return np.ravel_multi_index(bins[list(term)], shape), shape

        def boost(terms: Sequence[tuple[int, ...]], depth: int) -> None:
            grids = {term: grid(term) for term in terms}
            for _, (term, (cells, shape)) in product(range(cycles), grids.items()):
                step = rate * _fit_tree_table(
                    _histogram(cells, shape, labels, log_odds), depth
                )
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cells]

        def strength(pair: tuple[int, int]) -> float:
            return _split_gains(_histogram(*grid(pair), labels, log_odds), (1, 2)).max()

        varying = [feature for feature, cuts in enumerate(model.edges) if len(cuts)]
        boost([(feature,) for feature in varying], depth=2)
        boost(
            sorted(combinations(varying, 2), key=strength, reverse=True)[:pairs],
            depth=1,
        )
        return model


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. Node ``n`` has the children ``2n`` and ``2n + 1``; bins above its cut go right."""

    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    def _descend(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        tested = bins.ravel().take(
            (self.feature * len(node)).take(node) + np.arange(len(node))
        )
        return 2 * node + (tested > self.cut.take(node))

    def apply(self, bins: np.ndarray) -> np.ndarray:
        node = np.ones(bins.shape[1], np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = self._descend(bins, node)
        return self.leaves[node - len(self.leaves)]

    @classmethod
    def fit(
        cls, bins: np.ndarray, targets: np.ndarray, usable: np.ndarray, depth: int
    ) -> "_Tree":
        """Grow level by level on the ``usable`` features. ``targets`` holds gradients and curvatures."""
        tree = cls(
            np.zeros(2**depth, np.int64),
            np.zeros(2**depth, np.uint8),
            np.zeros(2**depth),
        )
        node = np.ones(bins.shape[1], np.int64)
        for width in 2 ** np.arange(depth):
            cells = (node - width) * BINS + bins[usable]
            sums = np.array(
                [
                    [np.bincount(row, weights, width * BINS) for row in cells]
                    for weights in targets
                ]
            )
            gains = _split_gains(
                sums.reshape(2, len(usable), width, BINS).swapaxes(1, 2), [3]
            )
            feature, cut = np.divmod(gains.reshape(width, -1).argmax(axis=1), BINS - 1)
            tree.feature[width : 2 * width], tree.cut[width : 2 * width] = (
                usable[feature],
                cut,
            )
            node = tree._descend(bins, node)
        gradient, curvature = (
            np.bincount(node - 2**depth, weights, 2**depth) for weights in targets
        )
        tree.leaves[:] = gradient / (curvature + L2_PENALTY)
        return tree


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees for the logistic loss."""

    edges: Sequence[np.ndarray]
    intercept: float
    rate: float
    trees: list[_Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        return self.intercept + self.rate * sum(tree.apply(bins) for tree in self.trees)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Each tree sees half of the features, and a reweighted draw of rows that favours those still misjudged."""
        model = cls(
            [_bin_edges(values) for values in features.T],
            _prior_log_odds(labels),
            rate,
            [],
        )
        bins = _bin_features(features, model.edges)
        log_odds = np.full(len(labels), model.intercept)
        random = np.random.default_rng(seed)
        for _ in range(trees):
            chance = sigmoid(log_odds)
            wanted = np.clip(np.abs(labels - chance), 0.03, 1)
            drawn = np.flatnonzero(random.random(len(labels)) < wanted)
            targets = (
                np.stack([labels - chance, chance * (1 - chance)])[:, drawn]
                / wanted[drawn]
            )
            usable = random.permutation(len(bins))[: (len(bins) + 1) // 2]
            model.trees.append(
                _Tree.fit(bins.take(drawn, axis=1), targets, usable, depth)
            )
            log_odds += rate * model.trees[-1].apply(bins)
        return model
