"""Gradient-boosted trees for binary classification with monotonic constraints, which MLlib's trees do not support."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in flat node arrays. Leaves point to themselves, so every traversal can run ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Traversal is vectorized across rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            go_right = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = self.children[nodes, go_right.astype(int)]
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Estimator that trains a tree ensemble using Newton steps on the logistic loss."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, monotone_constraints: np.ndarray
    ) -> Forest:
        """Fit to 0/1 labels. Predictions are non-decreasing in features with constraint 1, non-increasing with -1."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(self, features, monotone_constraints)
        margins = np.full(len(labels), bias)
        roots = []
        for _ in range(self.trees):
            probabilities = sigmoid(margins)
            roots.append(
                builder.grow(
                    probabilities - labels, probabilities * (1 - probabilities), margins
                )
            )
        return Forest(
            bias, self.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
        )


class _TreeBuilder:
    """Builds trees on binned features and stores their nodes as (feature, threshold, children, value)."""

    def __init__(
        self,
        settings: GradientBoosting,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
    ):
        self.settings = settings
        self.directions = monotone_constraints[:, None]
        self.thresholds = np.array(
            [_compute_bin_edges(column) for column in features.T]
        )
        self.bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.thresholds, features.T)
            ]
        )
        self.nodes = []

    def grow(
        self, gradient: np.ndarray, hessian: np.ndarray, margins: np.ndarray
    ) -> int:
        """Build a tree, add its predictions to ``margins`` in place and return its root index."""

        def build_node(
            rows: np.ndarray, remaining_depth: int, min_weight: float, max_weight: float
        ) -> int:
            node = len(self.nodes)
            weight, loss = self._best_weight(
                gradient[rows].sum(), hessian[rows].sum(), min_weight, max_weight
            )
            self.nodes.append(
                (0, 0.0, (node, node), self.settings.learning_rate * weight)
            )
            split = remaining_depth and self._best_split(
                rows, gradient[rows], hessian[rows], min_weight, max_weight, loss
            )
            if not split:
                margins[rows] += self.settings.learning_rate * weight
                return node
            feature, split_bin, mid_weight = split
            # To preserve monotonicity, the midpoint weight bounds the leaves in both subtrees of a constrained split.
            child_bounds = {
                0: [(min_weight, max_weight)] * 2,
                1: [(min_weight, mid_weight), (mid_weight, max_weight)],
                -1: [(mid_weight, max_weight), (min_weight, mid_weight)],
            }
            go_right = self.bins[feature, rows] > split_bin
            child_inputs = zip(
                (rows[~go_right], rows[go_right]),
                child_bounds[self.directions[feature, 0]],
            )
            children = tuple(
                build_node(child_rows, remaining_depth - 1, *bounds)
                for child_rows, bounds in child_inputs
            )
            self.nodes[node] = (
                feature,
                self.thresholds[feature, split_bin],
                children,
                0.0,
            )
            return node

        return build_node(np.arange(len(margins)), self.settings.depth, -np.inf, np.inf)

    def _best_weight(self, gradient, hessian, min_weight: float, max_weight: float):
        weight = np.clip(
            -gradient / (hessian + self.settings.l2), min_weight, max_weight
        )
        return (
            weight,
            gradient * weight + 0.5 * (hessian + self.settings.l2) * weight**2,
        )

    def _best_split(
        self,
        rows,
        gradient,
        hessian,
        min_weight: float,
        max_weight: float,
        parent_loss: float,
    ):
        """Return the feature, bin and midpoint weight of the best valid split, or None if no split reduces the loss."""
        bins = self.bins[:, rows]
        cumulative_hist = np.cumsum(
            [
                [np.bincount(feature_bins, stat, _NUM_BINS) for feature_bins in bins]
                for stat in (gradient, hessian)
            ],
            axis=2,
        )
        left_weight, left_loss = self._best_weight(
            *cumulative_hist[:, :, :-1], min_weight, max_weight
        )
        right_weight, right_loss = self._best_weight(
            *(cumulative_hist[:, :, -1:] - cumulative_hist[:, :, :-1]),
            min_weight,
            max_weight
        )
        losses = np.where(
            self.directions * (right_weight - left_weight) >= 0,
            left_loss + right_loss,
            np.inf,
        )
        best = np.unravel_index(losses.argmin(), losses.shape)
        return (
            (*best, (left_weight[best] + right_weight[best]) / 2)
            if losses[best] < parent_loss - 1e-9
            else None
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return sorted bin edges at midpoints between adjacent values, using the widest gaps and evenly spaced ranks."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    gap_edges = midpoints[
        np.argsort(np.diff(unique_values), kind="stable")[-(_NUM_BINS // 4) :]
    ]
    edges = np.union1d(
        gap_edges, midpoints[:: len(midpoints) // (_NUM_BINS - 1 - len(gap_edges)) + 1]
    )
    return np.pad(edges, (0, _NUM_BINS - 1 - len(edges)), constant_values=np.inf)
