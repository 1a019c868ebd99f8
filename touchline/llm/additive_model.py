"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Cyclic boosting updates each table in turn with a depth-2 tree scaled by a small learning rate. This
spreads the contribution across correlated features and keeps each table interpretable on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from touchline.llm.boosted_trees import sigmoid

_BINS, _PAIR_BINS = 256, 32
_L2_PENALTY = 2.0


@dataclass(frozen=True, eq=False)
class Term:
    """Per-bin log-odds contributions of a feature or feature pair. Bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat lookup table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


def _quantile_edges(values: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return [
        np.unique(column)
        for column in np.quantile(values, np.arange(1, num_bins) / num_bins, axis=0).T
    ]


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of the best split along the last axis and the number of bins in its left leaf."""
    cum_grad = gradients.cumsum(axis=-1)
    cum_hess = hessians.cumsum(axis=-1)
    scores = cum_grad**2 / (cum_hess + _L2_PENALTY)
    scores += (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_PENALTY
    )
    return scores.max(axis=-1), scores.argmax(axis=-1) + 1


def _fit_leaves_1d(gradients: np.ndarray, hessians: np.ndarray) -> list[slice]:
    root_split = _find_best_splits(gradients, hessians)[1]
    leaves = []
    for start, stop in ((0, root_split), (root_split, len(gradients))):
        if start < stop:
            split = (
                start
                + _find_best_splits(gradients[start:stop], hessians[start:stop])[1]
            )
            leaves += [slice(start, split), slice(split, stop)]
    return leaves


def _fit_leaves_2d(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, list[tuple[slice, slice]]]:
    """Return the score and leaves of the best tree that splits on one feature, then on the other in each child."""
    trees = []
    for transposed in (False, True):
        cum_sums = [
            (sums.T if transposed else sums).cumsum(axis=0)
            for sums in (gradients, hessians)
        ]
        left_scores, left_splits = _find_best_splits(*cum_sums)
        right_scores, right_splits = _find_best_splits(
            *(sums[-1] - sums for sums in cum_sums)
        )
        row = int((left_scores + right_scores).argmax())
        children = (
            (slice(row + 1), left_splits[row]),
            (slice(row + 1, None), right_splits[row]),
        )
        leaves = [
            (rows, cols)
            for rows, split in children
            for cols in (slice(split), slice(split, None))
        ]
        trees.append(
            (
                left_scores[row] + right_scores[row],
                [leaf[::-1] for leaf in leaves] if transposed else leaves,
            )
        )
    return max(trees, key=lambda tree: tree[0])


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> list[np.ndarray]:
    probs = sigmoid(margins)
    derivatives = (labels - probs, probs * (1 - probs))
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' lookup tables and the margins in place."""
    binned = [(term, term.cells(values)) for term in terms]
    for term, cells in binned * num_rounds:
        gradients, hessians = _histograms(term, cells, labels, margins)
        is_pair = len(term.features) == 2
        update = np.zeros(term.table.shape)
        for leaf in (
            _fit_leaves_2d(gradients, hessians)[1]
            if is_pair
            else _fit_leaves_1d(gradients, hessians)
        ):
            update[leaf] = (
                learning_rate
                * gradients[leaf].sum()
                / (hessians[leaf].sum() + _L2_PENALTY)
            )
        term.table[...] += update
        margins += update.take(cells)


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts log-odds as an intercept plus main-effect and interaction terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        pairs: int = 6,
        num_rounds: int = 40,
        learning_rate: float = 0.1,
    ):
        """Fit main effects, then the ``pairs`` interactions that best explain the residuals. Labels must be in [0, 1]."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        margins = np.full(len(labels), intercept)
        features = range(values.shape[1])
        main_edges = _quantile_edges(values, _BINS)
        pair_edges = _quantile_edges(values, _PAIR_BINS)
        main_effects = [_init_term((feature,), main_edges) for feature in features]
        _boost(main_effects, values, labels, margins, num_rounds, learning_rate)

        def score_interaction(pair: Term) -> float:
            return _fit_leaves_2d(
                *_histograms(pair, pair.cells(values), labels, margins)
            )[0]

        candidates = [
            _init_term(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
        _boost(interactions, values, labels, margins, num_rounds, learning_rate)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        contributions = (term.table.take(term.cells(values)) for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(values), self.intercept)))
