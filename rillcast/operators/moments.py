"""Single-pass computation of means and covariances.

These are sufficient statistics for correlations and regularised linear models, and can be merged across disjoint
sets of rows. One pass therefore covers any number of folds, years or penalties.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted


@dataclass(frozen=True)
class Moments:
    """Summary statistics for ``count`` rows. ``scatter`` is the sum of outer products of deviations from ``mean``."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Return a mask of non-constant columns. Unlike a check on the computed variance, this is exact."""
        return self.low < self.high

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.count

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def to_json(self) -> dict:
        return {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }

    @classmethod
    def from_json(cls, data: dict) -> "Moments":
        return cls(
            **{
                name: value if name == "count" else np.array(value)
                for name, value in data.items()
            }
        )


@dataclass(frozen=True)
class PairwiseMoments:
    """Statistics for ``count`` rows with missing values, sufficient to derive moments for any constant imputation.

    Entry [i, j] of each matrix covers the rows where both columns are non-null: the row count, the mean of column i,
    and the covariance. The bounds are NaN for an all-null column.
    """

    count: int
    pair_counts: np.ndarray
    pair_means: np.ndarray
    pair_covariances: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def filled(self, fill_values: np.ndarray) -> Moments:
        """Return the moments after imputing missing values with ``fill_values``."""
        # After centring on the fill values, imputed entries are zero and contribute nothing to the sums.
        offsets = self.pair_means - fill_values[:, None]
        sums = np.diag(self.pair_counts * offsets)
        scatter = (
            self.pair_counts * (self.pair_covariances + offsets * offsets.T)
            - np.outer(sums, sums) / self.count
        )
        imputed = np.where(np.diag(self.pair_counts) < self.count, fill_values, np.nan)
        low = np.fmin(self.low, imputed)
        high = np.fmax(self.high, imputed)
        mean = np.where(low < high, fill_values + sums / self.count, low)
        return Moments(
            self.count, mean, scatter * np.outer(low < high, low < high), low, high
        )


def merge_moments(parts: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return reduce(Moments.__add__, parts)


def observed_means(parts: Sequence[PairwiseMoments]) -> np.ndarray:
    """Return the mean of each column's non-null values, or 0 for an all-null column."""
    sums = sum(np.diag(part.pair_counts * part.pair_means) for part in parts)
    counts = sum(np.diag(part.pair_counts) for part in parts)
    # Clip to the bounds so that a constant column's mean is exact and the column stays constant after imputation.
    low = np.fmin.reduce([part.low for part in parts])
    high = np.fmax.reduce([part.high for part in parts])
    return np.where(counts > 0, np.clip(sums / np.maximum(counts, 1), low, high), 0)


def merge_imputed_moments(
    parts: Sequence[PairwiseMoments], means: np.ndarray | None = None
) -> Moments:
    """Merge ``parts`` after imputing missing values with ``means``, which default to the pooled observed means."""
    means = observed_means(parts) if means is None else means
    return merge_moments(part.filled(means) for part in parts)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, PairwiseMoments]:
    """Compute pairwise moments of numeric ``columns`` for each value of ``group``, with one aggregate per column pair.

    The results are collected to the driver, so ``group`` must have low cardinality, such as a fold or a year.
    """
    n_cols = len(columns)
    exprs = [f"double({quoted(name)})" for name in columns]
    pairs = [
        (i, j, exprs[i], exprs[j])
        for i, j in combinations_with_replacement(range(n_cols), 2)
    ]
    # Append a pair of constants to get the total row count.
    structs = (
        "({} AS i, {} AS j, {} AS x, {} AS y)".format(*pair)
        for pair in [*pairs, (n_cols, n_cols, "0D", "0D")]
    )
    stats_df = (
        df.select(group.alias("group"), F.expr(f"inline(array({', '.join(structs)}))"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("group", "i", "j")
        .agg(
            F.count("*"),
            F.avg("x"),
            F.avg("y"),
            F.covar_pop("x", "y"),
            F.min("x"),
            F.max("x"),
        )
    )

    stats_by_group = defaultdict(lambda: np.zeros((n_cols + 1, n_cols + 1, 5)))
    for key, i, j, count, mean_i, mean_j, *rest in stats_df.collect():
        stats_by_group[key][i, j], stats_by_group[key][j, i] = (count, mean_i, *rest), (
            count,
            mean_j,
            *rest,
        )

    def to_pairwise_moments(stats: np.ndarray) -> PairwiseMoments:
        counts, means, covariances, *bounds = np.moveaxis(stats[:-1, :-1], 2, 0)
        low, high = (
            np.where(np.diag(counts) > 0, np.diag(bound), np.nan) for bound in bounds
        )
        return PairwiseMoments(
            int(stats[-1, -1, 0]), counts, means, covariances, low, high
        )

    return {key: to_pairwise_moments(stats) for key, stats in stats_by_group.items()}


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over all of ``df`` with mean imputation, or return None if it is empty."""
    parts = list(compute_grouped_moments(df, columns, F.lit(0)).values())
    return merge_imputed_moments(parts) if parts else None
