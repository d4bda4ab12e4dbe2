"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 128
_L2_PENALTY = 1.0
_MIN_LEAF_SIZE = 2


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. A row moves to `child` if its `feature` is at most `threshold`, else to `child + 1`.

    Leaves point to themselves and have an infinite threshold, so all trees are traversed in `depth` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, nodes: list[tuple[int, float, int, float]], roots: list[int], depth: int
    ) -> "Forest":
        """Build a forest from (feature, threshold, child, value) node tuples."""
        return cls(*map(np.array, zip(*nodes)), np.array(roots), depth)

    @classmethod
    def constant(cls, log_odds: float) -> "Forest":
        """Build a forest that predicts the same score for every row."""
        return cls.of([(0, np.inf, 0, log_odds)], [0], 0)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 3,
    rate: float = 0.2,
) -> Forest:
    """Fit Newton-boosted trees to boolean `labels` using logistic loss.

    Each feature's monotonic constraint is 1 (non-decreasing score), -1 (non-increasing score) or 0 (unconstrained).
    """
    builder = _TreeBuilder(features, np.asarray(monotonic_constraints), rate)
    prior = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    builder.nodes.append((0, np.inf, 0, prior))
    builder.scores += prior
    roots = [0]
    for _ in range(num_trees):
        probs = _sigmoid(builder.scores)
        roots.append(builder.add_tree(labels - probs, probs * (1 - probs), max_depth))
    return Forest.of(builder.nodes, roots, max_depth)


class _TreeBuilder:
    """Builds trees on binned features and updates the training scores as leaves are added."""

    def __init__(
        self, features: np.ndarray, monotonic_constraints: np.ndarray, rate: float
    ):
        self.nodes = []
        self.scores = np.zeros(len(features))
        self._directions = monotonic_constraints
        self._rate = rate
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(self._cuts, features.T)
            ]
        )

    def add_tree(
        self, residual: np.ndarray, hessian: np.ndarray, max_depth: int
    ) -> int:
        """Append one tree and return the index of its root node.

        A split on a constrained feature bounds both subtrees at the midpoint of their values to enforce monotonicity.
        """
        root = len(self.nodes)
        self.nodes.append(None)
        stack = [(root, np.arange(len(residual)), max_depth, -np.inf, np.inf)]
        while stack:
            node, rows, remaining_depth, low, high = stack.pop()
            split = (
                self._best_split(rows, residual[rows], hessian[rows], low, high)
                if remaining_depth
                else None
            )
            if split is None:
                value = (
                    self._rate
                    * _leaf_value_and_gain(
                        residual[rows].sum(), hessian[rows].sum(), low, high
                    )[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                self.scores[rows] += value
                continue
            feature, split_bin, midpoint = split
            child = len(self.nodes)
            right_mask = self._bins[rows, feature] > split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], child, 0.0)
            self.nodes += [None, None]
            bounds = {-1: (low, midpoint), 0: (low, high), 1: (midpoint, high)}
            stack.append(
                (
                    child,
                    rows[~right_mask],
                    remaining_depth - 1,
                    *bounds[-self._directions[feature]],
                )
            )
            stack.append(
                (
                    child + 1,
                    rows[right_mask],
                    remaining_depth - 1,
                    *bounds[self._directions[feature]],
                )
            )
        return root

    def _best_split(
        self,
        rows: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and midpoint of the child values for the highest-gain valid split, or None."""
        num_features = self._bins.shape[1]
        flat_bins = (self._bins[rows] + np.arange(num_features) * _BINS).ravel()
        stats = (residual, hessian, np.ones(len(rows)))
        histograms = [
            np.bincount(flat_bins, np.repeat(stat, num_features), num_features * _BINS)
            for stat in stats
        ]
        left = np.reshape(histograms, (3, num_features, _BINS)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = _leaf_value_and_gain(
            *left[:2], low, high
        ), _leaf_value_and_gain(*right[:2], low, high)
        is_valid = np.minimum(left[2], right[2]) >= _MIN_LEAF_SIZE
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(
            is_valid,
            left_gain
            + right_gain
            - _leaf_value_and_gain(residual.sum(), hessian.sum(), low, high)[1],
            0,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _leaf_value_and_gain(
    residual: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value in [low, high] and its loss reduction, given the residual and Hessian sums."""
    value = np.clip(residual / (hessian + _L2_PENALTY), low, high)
    return value, value * residual - (hessian + _L2_PENALTY) * value**2 / 2


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, limited to the quantiles and widest gaps if too numerous."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        midpoints[:-1], np.quantile(values, np.linspace(0, 1, _BINS * 3 // 4 - 1))
    )
    return midpoints[
        np.union1d(
            quantile_indices,
            np.argsort(np.diff(distinct), kind="stable")[-(_BINS // 4) :],
        )
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
