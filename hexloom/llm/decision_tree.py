"""A binary decision tree classifier for small, in-memory datasets."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Maximum number of quantile bins per feature.
_MAX_BINS = 48


class Split(NamedTuple):
    """An internal node that routes to ``low`` if the feature is at most the threshold, and to ``high`` otherwise.

    A leaf is the fraction of positive labels among the training samples that reached it.
    """

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    bin_values = np.unique(values)
    if len(bin_values) > _MAX_BINS:
        # Exclude the dominant value (the median, often zero) so that the quantiles separate the remaining values.
        non_median = values[values != np.median(values)]
        bin_values = np.union1d(
            np.quantile(non_median, np.linspace(0, 1, _MAX_BINS - 1), method="lower"),
            np.median(values),
        )
    return (bin_values[:-1] + bin_values[1:]) / 2


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_gain: float,
    weights: np.ndarray | None = None,
) -> Tree:
    """Greedily fit a tree to boolean labels, pruning subtrees that avoid fewer than ``min_gain`` errors per split.

    The split criterion is the square root of Gini impurity (Kearns and Mansour, 1996). It favors pure nodes
    over balanced but impure splits, which yields simpler trees. ``weights`` are integer frequency weights.
    Ties go to the first feature. With no samples, the tree is a single leaf that predicts true.
    """
    if not len(labels):
        return 1.0
    feature_names = list(features)
    thresholds = [_candidate_thresholds(values) for values in features.values()]
    bins = np.stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(thresholds, features.values())
        ],
        axis=1,
    )
    weights, feature_offsets = (
        np.ones(len(labels)) if weights is None else weights
    ), np.arange(len(feature_names)) * _MAX_BINS

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        """Return the cumulative histogram of sample weights, indexed by label, feature and bin."""
        flat_indices = (
            bins[rows]
            + feature_offsets
            + labels[rows, None] * len(feature_names) * _MAX_BINS
        )
        totals = np.bincount(
            flat_indices.ravel(),
            np.repeat(weights[rows], len(feature_names)),
            2 * len(feature_names) * _MAX_BINS,
        )
        return totals.reshape(2, -1, _MAX_BINS).cumsum(axis=2)

    def build_subtree(
        rows: np.ndarray, weight_below: np.ndarray, depth: int
    ) -> tuple[Tree, float]:
        """Return a subtree and its cost: the expected errors plus a penalty per split."""
        (negatives, positives), weight_above = (
            weight_below[:, 0, -1].tolist(),
            weight_below[:, :, -1:] - weight_below,
        )
        leaf = positives / (negatives + positives), 2 * negatives * positives / (
            negatives + positives
        )
        is_valid_split = (weight_below.sum(axis=0) > 0) & (weight_above.sum(axis=0) > 0)
        if depth == max_depth or leaf[1] <= min_gain or not is_valid_split.any():
            return leaf
        impurity = np.where(
            is_valid_split,
            np.sqrt(weight_below.prod(axis=0)) + np.sqrt(weight_above.prod(axis=0)),
            np.inf,
        )
        best_feature, best_bin = np.unravel_index(impurity.argmin(), impurity.shape)
        is_low = bins[rows, best_feature] <= best_bin
        low_rows, high_rows = rows[is_low], rows[~is_low]
        low_histogram = (
            build_histogram(low_rows)
            if len(low_rows) < len(high_rows)
            else weight_below - build_histogram(high_rows)
        )
        children, costs = zip(
            build_subtree(low_rows, low_histogram, depth + 1),
            build_subtree(high_rows, weight_below - low_histogram, depth + 1),
        )
        split = (
            Split(
                feature_names[best_feature],
                float(thresholds[best_feature][best_bin]),
                *children
            ),
            sum(costs) + min_gain,
        )
        return split if split[1] < leaf[1] else leaf

    all_rows = np.arange(len(labels))
    return build_subtree(all_rows, build_histogram(all_rows), 0)[0]


def predict_probabilities(
    tree: Tree, feature_names: Sequence[str], rows: Sequence[Sequence[float]]
) -> list[float]:
    """Return the positive-class probability for each row, whose values are in ``feature_names`` order."""
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    probabilities = []
    for row in rows:
        node = tree
        while isinstance(node, Split):
            node = (
                node.low
                if row[feature_indices[node.feature]] <= node.threshold
                else node.high
            )
        probabilities.append(node)
    return probabilities
