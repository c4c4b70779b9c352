"""Test linear models against NumPy reference results computed from row-level data."""

import numpy as np
import pytest

from rillcast.modeling.ensembles import fit_non_negative_blend
from rillcast.modeling.frame import prepare_training_frame
from rillcast.modeling.linear import fit_linear, fit_line_per_group
from rillcast.modeling.logistic import fit_logistic
from rillcast.modeling.weather import SNOW_FEATURES
from rillcast.operators.moments import compute_moments
from rillcast.operators.profiling import (
    compute_feature_drift,
    compute_pairwise_correlations,
)
from rillcast.plans import linear, sql
from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows

FEATURES = list(SNOW_FEATURES)


@pytest.fixture(scope="module")
def days(database):
    query = f"""
        SELECT *, {sql.side("row_id")} = 'train' AS train, year(obs_day) AS year,
               year(loaded_at AT TIME ZONE 'UTC') AS load_year
        FROM {sql.WEATHER} WHERE snow_in IS NOT NULL"""
    return database.table(query).to_pandas()


def standardise_features(df, train) -> np.ndarray:
    means = train[FEATURES].mean()
    stddevs = (
        train[FEATURES]
        .fillna(means)
        .std(ddof=0)
        .where(train[FEATURES].nunique() > 1, np.inf)
    )
    return ((df[FEATURES].fillna(means) - means) / stddevs).to_numpy()


def compute_ridge_errors(train, test, penalty: float) -> np.ndarray:
    x = standardise_features(train, train)
    y = train.snow_in.to_numpy()
    coefficients = np.linalg.solve(
        x.T @ x / len(y) + penalty * np.eye(7), x.T @ (y - y.mean()) / len(y)
    )
    return (
        y.mean()
        + standardise_features(test, train) @ coefficients
        - test.snow_in.to_numpy()
    )


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def moments(spark, rows, schema):
    df = frame(spark, rows, schema).repartition(3)
    return compute_moments(df, df.columns)


def test_ridge_cross_validation(spark, data_dir, days):
    train, expected = days[days.train], []
    for candidate, penalty in enumerate(linear.RIDGE_PENALTIES, 1):
        fold_errors = [
            compute_ridge_errors(
                train[train.row_id % 5 != k], train[train.row_id % 5 == k], penalty
            )
            for k in range(5)
        ]
        holdout_errors = compute_ridge_errors(train, days[~days.train], penalty)
        expected.append(
            (
                candidate,
                float(penalty),
                rms(np.concatenate(fold_errors)),
                rms(holdout_errors),
            )
        )
    ranked = [
        (*row, rank)
        for rank, row in enumerate(sorted(expected, key=lambda row: row[2]), 1)
    ]
    assert_rows_equal(linear.snow_ridge_cross_validation(spark, data_dir), ranked)


def test_yearly_backtest(spark, data_dir, days):
    complete_cases = days.dropna(subset=[*FEATURES, "year"])
    expected = []
    for year, test in complete_cases.groupby("year"):
        if len(
            train := complete_cases[complete_cases.year.between(year - 3, year - 1)]
        ):
            errors = (
                compute_ridge_errors(train, test, 0.01),
                test.snow_in - train.snow_in.mean(),
            )
            expected.append((int(year), len(train), len(test), *map(rms, errors)))
    assert_rows_equal(linear.snow_yearly_backtest(spark, data_dir), expected)


def test_stream_refit_equals_batch_fits(spark, data_dir, days):
    complete_cases = days.dropna(subset=FEATURES)
    expected = []
    for year, batch in complete_cases.groupby("load_year"):
        previous = complete_cases[complete_cases.load_year < year]
        cumulative = complete_cases[complete_cases.load_year <= year]
        prior_rmse = (
            rms(compute_ridge_errors(previous, batch, 0.01)) if len(previous) else None
        )
        expected.append(
            (
                int(year),
                len(batch),
                len(cumulative),
                prior_rmse,
                rms(compute_ridge_errors(cumulative, cumulative, 0.01)),
            )
        )
    assert_rows_equal(linear.snow_stream_refit(spark, data_dir), expected)


def test_elastic_net_satisfies_kkt_conditions(spark, data_dir, days):
    train = days[days.train]
    x = standardise_features(train, train)
    y = train.snow_in.to_numpy()
    path = collect_rows(linear.snow_elastic_net_path(spark, data_dir))
    assert [row[:2] for row in path] == list(enumerate(linear.ELASTIC_NET_PENALTIES, 1))
    for _, penalty, intercept, coefficients, objective, count in path:
        beta = np.array(coefficients)
        errors = intercept + x @ beta - y
        gradient = x.T @ errors / len(y) + penalty / 2 * beta
        assert np.allclose(
            gradient[beta != 0], -penalty / 2 * np.sign(beta[beta != 0]), atol=1e-9
        )
        assert np.all(np.abs(gradient[beta == 0]) <= penalty / 2)
        penalty_term = penalty * (0.5 * np.abs(beta).sum() + 0.25 * beta @ beta)
        assert (intercept, objective, count) == pytest.approx(
            (y.mean(), rms(errors) ** 2 / 2 + penalty_term, len(y))
        )


def test_logistic_model_has_converged(spark, data_dir, days):
    train = days[days.train]
    holdout = days[~days.train]
    [model] = collect_rows(linear.snow_day_logistic(spark, data_dir))
    intercept, coefficients, objective, holdout_loss, n_train, n_snow = model
    beta = np.array(coefficients)

    def predict_proba(df):
        return 1 / (1 + np.exp(-intercept - standardise_features(df, train) @ beta))

    def log_loss(df):
        return -np.log(
            np.where(df.snow_in > 0, predict_proba(df), 1 - predict_proba(df))
        ).mean()

    residuals = predict_proba(train) - (train.snow_in > 0).to_numpy()
    assert abs(residuals.mean()) < 1e-6
    assert (
        np.abs(
            standardise_features(train, train).T @ residuals / len(train) + 0.01 * beta
        ).max()
        < 1e-6
    )
    assert (objective, holdout_loss) == pytest.approx(
        (log_loss(train) + 0.005 * beta @ beta, log_loss(holdout))
    )
    assert (n_train, n_snow) == (len(train), (train.snow_in > 0).sum())


def test_fit_logistic_returns_empty_result_for_single_class(spark):
    df = spark.range(50).selectExpr("id AS row_id", "false AS snowy", "string(id) AS x")
    assert fit_logistic(prepare_training_frame(df, "snowy", ["x"])).isEmpty()


def test_fit_linear_ignores_constant_features_and_keeps_precision_with_large_offsets(
    spark,
):
    points = [(0.1 if n % 4 else None, 1e9 + n, 3.0 * n) for n in range(30)]
    stats = moments(spark, points, "constant double, x double, y double")
    model = fit_linear(stats, l2=0)
    assert model.coefficients[0] == 0 and model.coefficients[1] / model.scale[
        1
    ] == pytest.approx(3)
    assert model.rmse(stats) < 1e-2


def test_wide_table_moments_match_mean_imputed_data(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((80, 20)) < 0.2, np.nan, rng.normal(1e6, size=(80, 20))
    )
    schema = ", ".join(f"c{n} double" for n in range(20))
    actual = moments(spark, np.where(np.isnan(values), None, values).tolist(), schema)
    imputed = np.where(np.isnan(values), np.nanmean(values, axis=0), values)
    assert actual.count == 80 and actual.mean == pytest.approx(
        imputed.mean(axis=0), abs=1e-8
    )
    assert actual.covariance == pytest.approx(np.cov(imputed.T, bias=True), abs=1e-8)


def test_blend_weights_are_non_negative(spark):
    a, b = np.random.default_rng(1).normal(size=(2, 400))
    stats = moments(
        spark, zip(a, b, a, 5 + 2 * a - b), "a double, b double, twin double, y double"
    )
    intercept, (weight_a, weight_b, weight_duplicate) = fit_non_negative_blend(stats)
    assert weight_b == 0 and min(weight_a, weight_duplicate) >= 0
    assert (weight_a + weight_duplicate, intercept) == pytest.approx(
        tuple(np.polyfit(a, 5 + 2 * a - b, 1))
    )


def test_fit_line_per_group_handles_degenerate_groups(spark):
    points = [
        ("line", 0.0, 0.0),
        ("line", 0.1, 0.3),
        ("line", 9.0, None),
        ("flat", 1.0, 0.1),
        ("flat", 2.0, 0.1),
    ]
    points += [("upright", 0.1, float(n)) for n in range(7)] + [
        ("upright", 5.0, None),
        ("empty", None, 1.0),
    ]
    fits_df = fit_line_per_group(
        frame(spark, points, "name string, x double, y double").repartition(3), "name"
    )
    expected = [("line", 2, 3.0, 0.0, 1.0), ("flat", 2, 0.0, 0.1, None)]
    expected += [("upright", 7, None, None, None), ("empty", 0, None, None, None)]
    assert_rows_equal(fits_df, expected)


def test_profiling_handles_constant_and_non_numeric_columns(spark):
    df = frame(
        spark, [("0.1", str(n), "M") for n in range(7)], "a string, b string, c string"
    ).repartition(3)
    assert_rows_equal(
        compute_pairwise_correlations(df, "abc"),
        [("a", "b", 7, None), ("a", "c", 0, None), ("b", "c", 0, None)],
    )
    assert_rows_equal(
        compute_feature_drift(df, df, "abc"),
        [("a", 0.0, 0, 0), ("b", 0.0, 0, 0), ("c", None, 7, 7)],
    )
