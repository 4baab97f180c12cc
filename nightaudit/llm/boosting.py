"""Gradient-boosted trees for binary classification, small enough to ship in a task closure."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightaudit.llm.ordinal import sigmoid

_BINS = 32
# Each tree samples rows in proportion to their absolute residual. Rows at or above this threshold
# are always sampled.
_CONFIDENT_ERROR = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        flat_x = np.ascontiguousarray(x.T).ravel()
        row_idx = np.arange(len(x))
        logits = np.zeros(len(x))
        for feature, threshold, leaf_value in zip(
            self.feature, self.threshold, self.leaf_value
        ):
            node = np.ones(len(x), np.int64)
            column_offsets = feature * len(x)
            for _ in range(len(leaf_value).bit_length() - 1):
                node = 2 * node + (
                    flat_x[column_offsets[node] + row_idx] > threshold[node]
                )
            logits += leaf_value[node - len(leaf_value)]
        return logits

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        num_trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 5.0,
    ) -> BoostedTrees:
        """Fit the trees by Newton boosting on the logistic loss, using histogram-based splits."""
        bin_edges = np.quantile(
            x, np.arange(1, _BINS) / _BINS, axis=0, method="lower"
        ).T
        bin_edges[:, 0] = x.min(axis=0)
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, x.T)], np.uint8
        ).T
        rng = np.random.default_rng(0)
        logits = np.zeros(len(x))
        trees = []
        for _ in range(num_trees):
            prob = sigmoid(logits)
            residual = y - prob
            sample_prob = np.clip(np.abs(residual) / _CONFIDENT_ERROR, 0.02, 1)
            sample_mask = rng.random(len(x)) < sample_prob
            grad_hess = (np.array([residual, prob * (1 - prob)]) / sample_prob)[
                :, sample_mask
            ]
            feature, split_bin, leaf_value = _grow_tree(
                binned[sample_mask], grad_hess, depth, l2_penalty
            )
            trees.append(
                (feature, bin_edges[feature, split_bin], learning_rate * leaf_value)
            )
            logits += cls(*(field[None] for field in trees[-1])).log_odds(x)
        return cls(*map(np.array, zip(*trees)))


def _grow_tree(
    binned: np.ndarray, grad_hess: np.ndarray, depth: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level from per-row negative gradients and Hessians."""
    num_features = binned.shape[1]
    feature, split_bin = np.zeros((2, 2**depth), np.int64)
    node = np.ones(len(binned), np.int64)
    for width in 2 ** np.arange(depth):
        hist_idx = (
            (node - width)[:, None] * num_features + np.arange(num_features)
        ) * _BINS + binned
        gradient, hessian = (
            np.bincount(
                hist_idx.ravel(),
                np.repeat(stat, num_features),
                width * num_features * _BINS,
            )
            .reshape(width, num_features, _BINS)
            .cumsum(axis=2)
            for stat in grad_hess
        )
        gain = gradient**2 / (hessian + l2_penalty)
        gain += (gradient[..., -1:] - gradient) ** 2 / (
            hessian[..., -1:] - hessian + l2_penalty
        )
        best_split = gain[..., :-1].reshape(width, -1).argmax(axis=1)
        feature[width : 2 * width], split_bin[width : 2 * width] = np.divmod(
            best_split, _BINS - 1
        )
        node = 2 * node + (
            binned[np.arange(len(node)), feature[node]] > split_bin[node]
        )
    gradient, hessian = (
        np.bincount(node - 2**depth, stat, 2**depth) for stat in grad_hess
    )
    return feature, split_bin, gradient / (hessian + l2_penalty)
