"""Linear models fitted and evaluated from moments that Spark aggregates in a single pass.

In all moments used here, the last column is the label and the others are the features.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted
from rillcast.functions.numbers import parse_numbers
from rillcast.modeling.frame import prepare_labelled_rows
from rillcast.operators.moments import (
    Moments,
    PairwiseMoments,
    compute_grouped_moments,
    compute_moments,
    observed_means,
    merge_imputed_moments,
)
from rillcast.operators.planning import evaluate_once
from rillcast.operators.splitting import TRAIN
from rillcast.session import create_report_df

_MAX_SWEEPS = 100_000
_CONVERGENCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``intercept + coefficients @ ((features - center) / scale)``."""

    intercept: float
    coefficients: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def mean_squared_error(self, moments: Moments) -> float:
        slopes = self.coefficients / self.scale
        bias = (
            self.intercept
            + slopes @ (moments.mean[:-1] - self.center)
            - moments.mean[-1]
        )
        weights = np.append(slopes, -1)
        return float(max(weights @ moments.covariance @ weights, 0) + bias**2)

    def rmse(self, moments: Moments) -> float:
        return self.mean_squared_error(moments) ** 0.5


def fit_linear(moments: Moments, l2: float, l1: float = 0.0) -> LinearModel:
    """Fit a linear model by minimising ``MSE / 2 + l1 * sum(|b|) + l2 / 2 * sum(b^2)``.

    Features are standardised by their mean and population standard deviation. Constant features get coefficient 0.
    """
    has_variance = moments.varies[:-1]
    scale = np.where(has_variance, moments.deviation[:-1], 1.0)
    inv_scale = has_variance / scale
    gram = moments.covariance[:-1, :-1] * np.outer(inv_scale, inv_scale) + np.diag(
        np.where(has_variance, l2, 1.0)
    )
    rhs = moments.covariance[:-1, -1] * inv_scale
    coefficients = np.linalg.lstsq(gram, rhs)[0]
    if l1:
        coefficients = _coordinate_descent(gram, rhs, l1, coefficients)
    return LinearModel(
        float(moments.mean[-1]),
        np.where(has_variance, coefficients, 0.0),
        moments.mean[:-1],
        scale,
    )


def _coordinate_descent(
    gram: np.ndarray, rhs: np.ndarray, l1: float, initial_coefficients: np.ndarray
) -> np.ndarray:
    """Run coordinate descent with soft thresholding (Friedman, Hastie and Tibshirani, 2010)."""
    coefficients = initial_coefficients.copy()
    for _ in range(_MAX_SWEEPS):
        previous = coefficients.copy()
        for j, row in enumerate(gram):
            residual_cov = rhs[j] - row @ coefficients + row[j] * coefficients[j]
            coefficients[j] = (residual_cov - min(max(residual_cov, -l1), l1)) / row[j]
        if (
            np.abs(coefficients - previous).max()
            <= _CONVERGENCE_TOLERANCE * np.abs(rhs).max()
        ):
            return coefficients
    warnings.warn(
        f"coordinate descent has not converged in {_MAX_SWEEPS} sweeps",
        RuntimeWarning,
        stacklevel=3,
    )
    return coefficients


def parse_complete_rows(
    df: DataFrame, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols``, parse ``columns`` as numbers, and drop rows with a missing value in any of them."""
    return df.select(evaluate_once(*extra_cols, *parse_numbers(columns))).dropna()


def ridge_cross_validation(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float],
    folds: int = 5,
    key: str = "row_id",
) -> DataFrame:
    """Rank ridge penalties by cross-validated RMSE on the training split, assigning folds by integer ``key``.

    Each fit computes imputation and scaling statistics from its own training folds to avoid data leakage.
    """
    fold = F.when(F.col("split") == TRAIN, F.pmod(key, folds))
    moments_by_fold = compute_grouped_moments(
        prepare_labelled_rows(df, label, features, key), [*features, "label"], fold
    )
    holdout = [moments_by_fold.pop(None)] if None in moments_by_fold else []
    train_folds = [moments_by_fold[fold_id] for fold_id in sorted(moments_by_fold)]
    cv_splits = [
        ([moments for moments in train_folds if moments is not test_fold], [test_fold])
        for test_fold in train_folds
    ]
    scores = [
        (
            candidate,
            float(penalty),
            _pooled_ridge_rmse(cv_splits, penalty),
            _pooled_ridge_rmse([(train_folds, holdout)], penalty),
        )
        for candidate, penalty in enumerate(penalties, 1)
    ]
    sorted_scores = sorted(scores, key=lambda score: score[2] or 0)
    ranked = [(*score, rank) for rank, score in enumerate(sorted_scores, 1)]
    schema = (
        "candidate int, penalty double, cv_rmse double, holdout_rmse double, rank int"
    )
    return create_report_df(df.sparkSession, ranked, schema)


def _pooled_ridge_rmse(
    splits: Sequence[tuple[list[PairwiseMoments], list[PairwiseMoments]]],
    penalty: float,
) -> float | None:
    """Return the pooled test RMSE over (train, test) splits, or None if no split has both train and test data."""
    squared_error_sum = count = 0
    for train_folds, test_folds in splits:
        if train_folds and test_folds:
            means = observed_means(train_folds)
            test_moments = merge_imputed_moments(test_folds, means)
            squared_error_sum += test_moments.count * fit_linear(
                merge_imputed_moments(train_folds), penalty
            ).mean_squared_error(test_moments)
            count += test_moments.count
    return (squared_error_sum / count) ** 0.5 if count else None


def elastic_net_path(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float],
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit an elastic net per penalty on the training split and report its standardised coefficients and objective."""
    train_df = prepare_labelled_rows(df, label, features).filter(
        F.col("split") == TRAIN
    )
    rows = []
    if moments := compute_moments(train_df, [*features, "label"]):
        for step, penalty in enumerate(penalties, 1):
            l1 = penalty * l1_ratio
            l2 = penalty * (1 - l1_ratio)
            model = fit_linear(moments, l2, l1)
            penalty_term = (
                l1 * np.abs(model.coefficients).sum()
                + l2 / 2 * np.square(model.coefficients).sum()
            )
            objective = model.mean_squared_error(moments) / 2 + float(penalty_term)
            rows.append(
                (
                    step,
                    float(penalty),
                    model.intercept,
                    model.coefficients.tolist(),
                    objective,
                    moments.count,
                )
            )
    schema = "step int, penalty double, intercept double, coefficients array<double>, objective double, n_train bigint"
    return create_report_df(df.sparkSession, rows, schema)


def yearly_backtest(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    date_col: Column,
    history_years: int = 3,
    penalty: float = 0.01,
) -> DataFrame:
    """Backtest ridge regression on each year, training on the preceding ``history_years``. Skips incomplete rows."""
    columns = [*features, label]
    complete_df = parse_complete_rows(df, columns, F.year(date_col).alias("_year"))
    moments_by_year = compute_grouped_moments(complete_df, columns, F.col("_year"))
    rows = []
    for year in sorted(moments_by_year):
        if history := [
            moments_by_year[y]
            for y in range(year - history_years, year)
            if y in moments_by_year
        ]:
            train = merge_imputed_moments(history)
            test = merge_imputed_moments([moments_by_year[year]])
            baseline_rmse = float(
                np.sqrt(test.covariance[-1, -1] + (test.mean[-1] - train.mean[-1]) ** 2)
            )
            rows.append(
                (
                    year,
                    train.count,
                    test.count,
                    fit_linear(train, penalty).rmse(test),
                    baseline_rmse,
                )
            )
    schema = "test_year int, n_train bigint, n_test bigint, rmse double, baseline_rmse double"
    return create_report_df(df.sparkSession, rows, schema)


def fit_line_per_group(
    df: DataFrame, group_col: str, tolerance: float = 1e-9
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, using the ``n_points`` rows where both are non-null.

    A single aggregation handles any number and size of groups. Results within ``tolerance`` of zero are set to 0.
    """
    fits_df = df.groupBy(group_col).agg(
        F.expr("regr_count(y, x) AS n_points"),
        F.expr("regr_slope(y, x) AS slope"),
        F.expr("regr_intercept(y, x) AS intercept"),
        F.expr("regr_r2(y, x) AS r2"),
        F.expr(
            "min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) AS x_varies"
        ),
        F.expr(
            "min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) AS y_varies"
        ),
    )
    defined_when = {
        "slope": "x_varies",
        "intercept": "x_varies",
        "r2": "x_varies AND y_varies",
    }
    exprs = [
        f"if({condition}, if(abs({name}) <= {tolerance}D, 0D, {name}), NULL) AS {name}"
        for name, condition in defined_when.items()
    ]
    return fits_df.selectExpr(quoted(group_col), "n_points", *exprs)
