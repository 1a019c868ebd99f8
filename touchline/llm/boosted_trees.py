"""Gradient-boosted trees over small integer features, compiled to a single SQL expression for inference."""

from dataclasses import dataclass

import numpy as np

# Features are clipped to this maximum so that each value can serve as its own histogram bin index.
MAX_FEATURE_VALUE = 63

_L2_PENALTY = 1.0
_MIN_GAIN = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Split:
    """A tree node that routes feature values <= ``limit`` to ``low`` and the rest to ``high``. Leaves are log-odds."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
):
    if depth:
        num_cols = features.shape[1]
        bins = (features + np.arange(num_cols) * (MAX_FEATURE_VALUE + 1)).reshape(-1)
        cum_grad, cum_hess = (
            np.bincount(
                bins, np.repeat(values, num_cols), num_cols * (MAX_FEATURE_VALUE + 1)
            )
            .reshape(num_cols, -1)
            .cumsum(axis=1)
            for values in (gradients, hessians)
        )
        scores = cum_grad**2 / (cum_hess + _L2_PENALTY)
        scores += (cum_grad[:, -1:] - cum_grad) ** 2 / (
            cum_hess[:, -1:] - cum_hess + _L2_PENALTY
        )
        feature, threshold = divmod(int(scores.argmax()), MAX_FEATURE_VALUE + 1)
        if scores[feature, threshold] > scores[feature, -1] + _MIN_GAIN:
            is_low = features[:, feature] <= threshold
            children = (
                _grow_tree(
                    features[mask],
                    gradients[mask],
                    hessians[mask],
                    depth - 1,
                    learning_rate,
                )
                for mask in (is_low, ~is_low)
            )
            return Split(feature, threshold, *children)
    return float(learning_rate * gradients.sum() / (hessians.sum() + _L2_PENALTY))


def _predict_tree(tree: Split | float, features: np.ndarray):
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, features)
    high_sql = _tree_to_sql(tree.high, features)
    return f"IF({features}[{tree.feature}] <= {tree.limit}, {low_sql}, {high_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as ``slope`` times the sum of the tree outputs, plus ``intercept``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.3,
    ):
        """Fit the ensemble using Newton boosting with logistic loss."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated by Platt scaling on held-out data. The slope stays near 1 for small samples."""
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        prior, coefs = np.array([1.0, 0.0]), np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design @ coefs)
            hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                2
            )
            coefs += np.linalg.solve(
                hessian, design.T @ (labels - probs) - _L2_PENALTY * (coefs - prior)
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def formula(self, features: str) -> str:
        """Build the SQL equivalent of :meth:`probabilities` for the array named by ``features``."""
        margin_sql = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"0.5D + 0.5D * tanh(0.5D * ({self.slope!r}D * ({margin_sql}) + {self.intercept!r}D))"
