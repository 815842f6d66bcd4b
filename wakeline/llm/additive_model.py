"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds is a sum of table lookups, one per feature and one per selected feature pair. Each table
is a sum of shallow trees, fitted by cyclic gradient boosting over the terms so that the contribution is
spread across correlated features. Pairwise terms are fitted to the residuals of the main effects.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# L2 regularization added to each leaf's Hessian, so that leaves with few samples stay near zero.
_RIDGE = 1.0


@dataclass(frozen=True)
class Boosting:
    n_bins: int = 64
    n_cycles: int = 60
    n_pairs: int = 8
    n_pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model, with bin edges per feature in `cuts` and log-odds per bin or bin pair in `tables`."""

    intercept: float
    cuts: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, config: Boosting = Boosting()
    ) -> AdditiveModel:
        """Fit the model to binary (0/1) labels. With no training rows, it always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        bin_edges = [_compute_bin_edges(values, config.n_bins) for values in features.T]
        booster = _Booster(
            _bins(features, bin_edges),
            [len(edges) + 1 for edges in bin_edges],
            labels,
            intercept,
        )
        non_constant_features = [
            feature for feature, edges in enumerate(bin_edges) if len(edges)
        ]
        tables = booster.boost(
            [(feature,) for feature in non_constant_features],
            config.n_cycles,
            config.learning_rate,
        )
        pairs = booster.strongest(
            list(combinations(non_constant_features, 2)), config.n_pairs
        )
        return cls(
            intercept,
            bin_edges,
            tables | booster.boost(pairs, config.n_pair_cycles, config.learning_rate),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bins(features, self.cuts)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)

    def to_json(self) -> str:
        tables = [
            {"features": term, "log_odds": table.tolist()}
            for term, table in self.tables.items()
        ]
        return json.dumps(
            {
                "intercept": self.intercept,
                "cuts": [edges.tolist() for edges in self.cuts],
                "tables": tables,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        payload = json.loads(text)
        tables = {
            tuple(table["features"]): np.array(table["log_odds"])
            for table in payload["tables"]
        }
        return cls(
            payload["intercept"], [np.array(edges) for edges in payload["cuts"]], tables
        )


class _Booster:
    """Gradient booster that tracks each training row's log-odds and fits trees to residual histograms."""

    def __init__(
        self,
        bins: list[np.ndarray],
        n_bins: list[int],
        labels: np.ndarray,
        intercept: float,
    ):
        self._bins = bins
        self._n_bins = n_bins
        self._labels = labels
        self._log_odds = np.full(len(labels), intercept)

    def boost(
        self, terms: list[Term], n_cycles: int, learning_rate: float
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cell_indices = {term: self._cells(term) for term in terms}
        for term in terms * n_cycles:
            tree = learning_rate * _fit_tree(
                *self._histograms(term, cell_indices[term], self._derivatives())
            )
            tables[term] += tree
            self._log_odds += tree.ravel()[cell_indices[term]]
        return tables

    def strongest(self, terms: list[Term], n_terms: int) -> list[Term]:
        """Return the top `n_terms` terms, ranked by the loss reduction from a single tree."""
        derivatives = self._derivatives()

        def compute_gain(term: Term) -> float:
            residuals, hessians = self._histograms(term, self._cells(term), derivatives)
            return (_fit_tree(residuals, hessians) * residuals).sum()

        return sorted(terms, key=compute_gain, reverse=True)[:n_terms]

    def _derivatives(self) -> list[np.ndarray]:
        predictions = _logistic(self._log_odds)
        return [self._labels - predictions, predictions * (1 - predictions)]

    def _histograms(
        self, term: Term, cell_indices: np.ndarray, derivatives: list[np.ndarray]
    ) -> list[np.ndarray]:
        shape = self._shape(term)
        return [
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]

    def _shape(self, term: Term) -> list[int]:
        return [self._n_bins[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], self._shape(term)
        )


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Fit a tree with up to four leaves to a 1D or 2D histogram and return the Newton step for each cell."""
    if residuals.ndim == 1:
        children = _find_best_split(_compute_split_gains(residuals, hessians))
        return np.concatenate(
            [_fit_stump(residuals[child], hessians[child]) for child in children]
        )
    trees = [
        _fit_interaction_tree(residuals, hessians),
        _fit_interaction_tree(residuals.T, hessians.T).T,
    ]
    return max(trees, key=lambda tree: (tree * residuals).sum())


def _fit_interaction_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Split on the first feature, then split each child on the second.

    The three splits are chosen jointly, since in a pure interaction the first split alone has no gain.
    """
    left_sums = residuals.cumsum(axis=0), hessians.cumsum(axis=0)
    right_sums = [sums[-1] - sums for sums in left_sums]
    tree = np.empty_like(residuals)
    for child in _find_best_split(
        _compute_split_gains(*left_sums).max(axis=1)
        + _compute_split_gains(*right_sums).max(axis=1)
    ):
        tree[child] = _fit_stump(
            residuals[child].sum(axis=0), hessians[child].sum(axis=0)
        )
    return tree


def _fit_stump(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    leaf_values = np.empty_like(residuals)
    for leaf in _find_best_split(_compute_split_gains(residuals, hessians)):
        leaf_values[leaf] = residuals[leaf].sum() / (hessians[leaf].sum() + _RIDGE)
    return leaf_values


def _compute_split_gains(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin on the last axis. The final entry represents no split."""
    left_residuals = residuals.cumsum(axis=-1)
    left_hessians = hessians.cumsum(axis=-1)
    return left_residuals**2 / (left_hessians + _RIDGE) + (
        left_residuals[..., -1:] - left_residuals
    ) ** 2 / (left_hessians[..., -1:] - left_hessians + _RIDGE)


def _find_best_split(gains: np.ndarray) -> list[slice]:
    """Return the bin slices of the best split. Ties across empty bins use the midpoint to maximize the margin."""
    best_indices = np.flatnonzero(gains == gains.max())
    split_index = best_indices[len(best_indices) // 2] + 1
    return (
        [slice(0, split_index), slice(split_index, None)]
        if split_index < len(gains)
        else [slice(None)]
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place half the bin edges at quantiles and space the rest evenly to resolve rare and extreme values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    upper_indices = distinct.searchsorted(np.quantile(values, fractions), "right").clip(
        1, len(distinct) - 1
    )
    uniform_edges = distinct[0] + fractions * (distinct[-1] - distinct[0])
    return np.union1d(
        (distinct[upper_indices - 1] + distinct[upper_indices]) / 2, uniform_edges
    )


def _bins(features: np.ndarray, bin_edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        edges.searchsorted(values)
        for edges, values in zip(bin_edges, features.T, strict=True)
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-700, 700)))
