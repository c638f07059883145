"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds is a sum of lookup table entries, with one table per feature and one per selected feature pair.
Shallow trees are boosted round-robin over the terms, and each tree is immediately merged into its term's table.
Scoring therefore takes a few lookups and additions regardless of the number of trees, and each table can be
interpreted independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian. It shrinks the values of leaves with few rows or a single class.
_RIDGE = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `edges[f]` holds the bin edges of feature `f`; `tables[term]` maps a term's bins to log-odds."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row for each column of `features`."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of `features`."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    max_bins: int = 64,
    cycles: int = 50,
    pairs: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the model by gradient boosting with logistic loss.

    Boosts the main effects for `cycles` rounds, then the top `pairs` interactions ranked by gain on the residuals.
    Training is deterministic. With an empty training set, every predicted probability is 0.5.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = AdditiveModel(
        intercept, [_compute_bin_edges(column, max_bins) for column in features.T], {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_cell_indices(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def build_histograms(
        cell_indices: np.ndarray, shape: tuple[int, ...], probabilities: np.ndarray
    ) -> np.ndarray:
        weights = labels - probabilities, probabilities * (1 - probabilities)
        return np.stack(
            [
                np.bincount(cell_indices, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def boost(terms: list[tuple[int, ...]]) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for _ in range(cycles):
            for term, (cell_indices, shape) in cells_by_term.items():
                histograms = build_histograms(cell_indices, shape, _logistic(log_odds))
                step = learning_rate * (
                    _fit_univariate_tree(histograms, depth=2)
                    if len(term) == 1
                    else _fit_interaction_tree(histograms)[0]
                )
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cell_indices]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features])
    probabilities = _logistic(log_odds)
    gains = {
        pair: _fit_interaction_tree(
            build_histograms(*get_cell_indices(pair), probabilities)
        )[1]
        for pair in combinations(nonconstant_features, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    values, counts = np.unique(column, return_counts=True)
    split_indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, max_bins) * len(column) / max_bins
        )
    )
    split_indices = (
        np.unique(np.minimum(split_indices, len(values) - 2))
        if len(values) > 1
        else split_indices[:0]
    )
    return (values[split_indices] + values[split_indices + 1]) / 2


def _fit_univariate_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to one feature's gradient and Hessian histograms, and return the leaf value for each bin."""
    total = histograms.sum(axis=1, keepdims=True)
    if depth == 0 or histograms.shape[1] == 1:
        return np.repeat(_leaf_value(total), histograms.shape[1])
    left = histograms.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left) + _gain(total - left)) + 1
    return np.concatenate(
        [
            _fit_univariate_tree(histograms[:, :split], depth - 1),
            _fit_univariate_tree(histograms[:, split:], depth - 1),
        ]
    )


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features, and return its per-cell leaf values and its gain."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    column_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = np.stack(
        [
            prefix_sums,
            row_sums - prefix_sums,
            column_sums - prefix_sums,
            total - row_sums - column_sums + prefix_sums,
        ],
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    row_split, column_split = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_indices = 2 * (np.arange(gains.shape[0]) > row_split)[:, None] + (
        np.arange(gains.shape[1]) > column_split
    )
    return _leaf_value(quadrants[:, :, row_split, column_split])[leaf_indices], float(
        gains[row_split, column_split]
    )


def _leaf_value(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] / (grad_hess_sums[1] + _RIDGE)


def _gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] * _leaf_value(grad_hess_sums)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 500)))
