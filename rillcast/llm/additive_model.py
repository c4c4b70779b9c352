"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair. The tables are
learned by cyclic gradient boosting: each is updated in turn with a shallow tree fitted to the current gradients.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting an :class:`AdditiveModel`."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over the bins of one or two features. A value on a bin edge falls in the lower bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability from the summed log-odds of the intercept and terms."""
        base_log_odds = np.full(len(samples), self.intercept)
        return sigmoid(
            sum(
                (term.table.ravel()[term.cells(samples)] for term in self.terms),
                base_log_odds,
            )
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def init_terms(features_per_term: int, n_bins: int) -> list[Term]:
        edges = [_compute_bin_edges(values, n_bins) for values in samples.T]
        return [
            Term(
                features,
                tuple(edges[i] for i in features),
                np.zeros([len(edges[i]) + 1 for i in features]),
            )
            for features in combinations(range(len(edges)), features_per_term)
        ]

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and Hessians of the log loss in each cell."""
        probs = sigmoid(log_odds)
        grad_stats = weights * (labels - probs), weights * probs * (1 - probs)
        return np.stack(
            [
                np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
                for stat in grad_stats
            ]
        )

    def boost(terms: list[Term], n_cycles: int) -> list[Term]:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for term, cells in term_cells * n_cycles:
            step = config.learning_rate * _fit_shallow_tree(
                build_histograms(term, cells)
            )
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]
        return terms

    main_effects = boost(init_terms(1, config.bins), config.cycles)
    candidates = [
        term for term in init_terms(2, config.pair_bins) if min(term.table.shape) > 1
    ]
    candidates.sort(
        key=lambda term: -_quadrant_gains(
            build_histograms(term, term.cells(samples))
        ).max()
    )
    return AdditiveModel(
        intercept, main_effects + boost(candidates[: config.pairs], config.pair_cycles)
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges midway between adjacent values, at quantiles and in the widest gaps (likely class boundaries)."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    )
    edge_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[: n_bins // 8],
    )
    return (distinct[edge_idx] + distinct[edge_idx + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)


def _fit_leaf(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _LEAF_L2_PENALTY))


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the total gain for each split of a feature pair's histogram into four quadrants."""
    cum_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cum_sums[:, :-1, :-1]
    top = cum_sums[:, :-1, -1:]
    left = cum_sums[:, -1:, :-1]
    total = cum_sums[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_shallow_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree with at most four leaves and return its Newton step as a lookup table."""
    if sums.ndim == 3:
        gains = _quadrant_gains(sums)
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        halves = np.split(sums, [row + 1], axis=1)
        return np.block(
            [
                [
                    _fit_leaf(quadrant)
                    for quadrant in np.split(half, [column + 1], axis=2)
                ]
                for half in halves
            ]
        )
    if depth == 0 or sums.shape[1] == 1:
        return _fit_leaf(sums)
    cum_sums = sums.cumsum(axis=1)
    split_idx = (
        1
        + (
            _gain(cum_sums[:, :-1]) + _gain(cum_sums[:, -1:] - cum_sums[:, :-1])
        ).argmax()
    )
    return np.concatenate(
        [
            _fit_shallow_tree(child, depth - 1)
            for child in np.split(sums, [split_idx], axis=1)
        ]
    )
