"""Evaluate the accuracy of the model plans on holdout weather data."""

import json

import numpy as np
import pytest

from rillcast.modeling.boosting import find_early_stopping_point
from rillcast.modeling.weather import SNOW_FEATURES
from rillcast.plans import models, sql, weather
from tests.compare import Database, assert_rows_equal

MODEL_FAMILIES = {"linear", "forest", "boosted"}


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def history(tables_root) -> Database:
    return Database(str(tables_root / "sf0.01"))


@pytest.fixture(scope="module")
def run(spark, tables_root):
    return lambda plan: plan(spark, str(tables_root / "sf0.01")).toArrow().to_pandas()


@pytest.fixture(scope="module")
def days(history):
    return history.table(
        f"SELECT *, {sql.side('row_id')} = 'train' AS train FROM {sql.WEATHER}"
    ).to_pandas()


@pytest.fixture(scope="module")
def train(days):
    return days[days.train & days.snow_in.notna()]


@pytest.fixture(scope="module")
def holdout(days):
    return days[~days.train & days.snow_in.notna()]


@pytest.fixture(scope="module")
def baseline(train, holdout) -> float:
    return rms(holdout.snow_in - train.snow_in.mean())


@pytest.fixture(scope="module")
def incoming(history):
    feature_exprs = ", ".join(f"{sql.number(name)} AS {name}" for name in SNOW_FEATURES)
    df = history.table(
        f"SELECT row_id, {feature_exprs} FROM weather_incoming"
    ).to_pandas()
    return df.assign(
        wintry=(df.tmean_f <= 28) & (df.prcp_in >= 0.2), gaps=df.isna().sum(axis=1)
    )


def assert_more_snow_predicted_on_wintry_days(scored_df, incoming):
    df = scored_df.merge(incoming.drop_duplicates("row_id"), on="row_id")
    assert (df.n_imputed == df.gaps).all() and np.isfinite(df.prediction).all()
    assert df.prediction[df.wintry].mean() >= df.prediction[~df.wintry].mean() + 1


def test_model_search_from_csv_files(run, history):
    leaderboard = run(models.weather_model_search)
    [(n_labelled,)] = history.rows(
        f"SELECT count({sql.number('snow_in')}) FROM ({weather.WEATHER_CSV_INGEST_SQL})"
    )
    leader = leaderboard.iloc[0]
    assert (
        set(leaderboard.family) == MODEL_FAMILIES
        and leaderboard.model_id.is_unique
        and leaderboard.validation_rmse.is_monotonic_increasing
    )
    assert (
        leader.n_labelled == n_labelled
        and abs(leader.n_train - 0.8 * n_labelled) <= 4 * (0.16 * n_labelled) ** 0.5
    )
    assert leader.holdout_rmse <= 0.75 * leader.baseline_rmse


def test_snow_day_search(run, train):
    leaderboard = run(models.snow_day_model_search)
    assert (
        set(leaderboard.family) == MODEL_FAMILIES
        and leaderboard.validation_auc.is_monotonic_decreasing
    )
    assert leaderboard.holdout_auc[0] >= 0.93
    assert (leaderboard.n_train[0], leaderboard.n_snow[0]) == (
        len(train),
        (train.snow_in > 0).sum(),
    )


def test_resumed_search(run):
    leaderboard = run(models.model_search_restart).sort_values("candidate")
    assert list(leaderboard.trained_in_run) == [1, 1, 1, 2, 2, 2]
    assert list(leaderboard.family) == ["linear", "forest", "boosted"] * 2
    assert list(leaderboard["rank"]) == list(
        leaderboard.validation_rmse.rank(method="first")
    )


def test_leader_details(run, train, baseline):
    details = run(models.snow_leader_details).set_index("feature")
    precipitation = details.loc["prcp_in"]
    assert (
        details.importance.sum() == pytest.approx(1) and details.importance.min() >= 0
    )
    assert (
        details.n_imputed.to_dict() == train[list(SNOW_FEATURES)].isna().sum().to_dict()
    )
    assert precipitation.holdout_rmse <= 0.75 * baseline < precipitation.shuffled_rmse
    assert "maxDepth" in json.loads(precipitation.settings)


def test_exported_leader(run, incoming):
    scored_df = run(models.snow_leader_export)
    assert sorted(scored_df.row_id) == sorted(set(incoming.row_id))
    assert (scored_df.prediction - scored_df.reloaded_prediction).abs().max() <= 1e-9
    assert_more_snow_predicted_on_wintry_days(scored_df, incoming)


def test_stream_scoring(run, incoming):
    scored_df = run(models.snow_stream_scoring)
    assert sorted(scored_df.row_id) == sorted(incoming.row_id)
    assert_more_snow_predicted_on_wintry_days(scored_df, incoming)


def test_holdout_error_metrics_match_holdout_predictions(run, days, holdout, baseline):
    scored_df = run(models.snow_holdout_scoring)
    assert (
        sorted(scored_df.row_id) == sorted(days.row_id[~days.train])
        and np.isfinite(scored_df.prediction).all()
    )
    errors_df = holdout.merge(scored_df[["row_id", "prediction"]], on="row_id").eval(
        "error = prediction - snow_in"
    )

    report = run(models.snow_holdout_errors)
    assert len(report) == errors_df.station_id.nunique() + 1
    for row in report.itertuples():
        group = (
            errors_df
            if np.isnan(row.station_id)
            else errors_df[errors_df.station_id == row.station_id]
        )
        expected = (
            len(group),
            group.snow_in.mean(),
            rms(group.error),
            group.error.abs().mean(),
            group.error.mean(),
        )
        assert (
            row.n_rows,
            row.actual_mean,
            row.rmse,
            row.mae,
            row.bias,
        ) == pytest.approx(expected)
    overall = report[report.station_id.isna()].iloc[0]
    assert (
        overall.baseline_rmse == pytest.approx(baseline)
        and overall.rmse <= 0.75 * baseline
    )


def test_deeper_forests_reduce_training_error(run, train, holdout, baseline):
    forests = run(models.snow_random_forest)
    assert (
        list(forests.max_depth) == [2, 5, 8]
        and forests.train_rmse.is_monotonic_decreasing
    )
    assert forests.holdout_rmse[2] <= 0.75 * baseline and forests.baseline_rmse[
        0
    ] == pytest.approx(baseline)
    assert (forests.n_train[0], forests.n_holdout[0]) == (len(train), len(holdout))


def test_boosting_follows_early_stopping_rule(run, baseline):
    curve = run(models.snow_boosting_early_stop)
    assert list(curve["round"]) == list(
        range(1, (find_early_stopping_point(list(curve.validation_rmse), 3) or 30) + 1)
    )
    assert curve.fit_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.chosen]) == [curve.validation_rmse.idxmin()]
    assert curve.holdout_rmse[curve.chosen].item() <= 0.75 * baseline


def test_stacked_ensemble(run, holdout, baseline):
    df = run(models.snow_stacked_ensemble)
    design_matrix = (
        df[["linear_prediction", "forest_prediction", "boosted_prediction"]]
        .assign(intercept=1)
        .to_numpy()
    )
    weights = np.linalg.lstsq(design_matrix, df.prediction)[0]
    assert (
        len(df) == len(holdout)
        and np.allclose(design_matrix @ weights, df.prediction)
        and weights[:3].min() > -1e-9
    )
    assert rms(df.prediction - df.snow_in) < min(
        0.75 * baseline, rms(df.linear_prediction - df.snow_in)
    )


def test_model_card_and_structure_match_top_ranked_model(run, train):
    leader = run(models.snow_leaderboard).iloc[0]
    card = run(models.snow_leader_card)
    nodes = run(models.snow_leader_structure)
    assert {*card.model_id, *nodes.model_id} == {leader.model_id}
    assert list(card.fill_value) == pytest.approx(list(train[card.feature].mean()))
    assert set(nodes[nodes.kind == "leaf"].groupby("tree").n_rows.sum()) == {len(train)}


def test_temperature_only_multiclass_model_beats_class_prior_baseline(run, holdout):
    labelled_df = holdout[(holdout.snow_in > 0) | holdout.prcp_in.notna()]
    labels = np.where(
        labelled_df.snow_in > 0, 0, np.where(labelled_df.prcp_in > 0, 1, 2)
    )
    class_priors = np.bincount(labels) / len(labels)
    assert (
        0.3
        < run(models.day_kind_model_search).holdout_log_loss[0]
        < -0.9 * class_priors @ np.log(class_priors)
    )


def test_every_model_is_ranked_saved_and_reloaded(run, train, baseline):
    leaderboard = run(models.snow_full_leaderboard)
    assert leaderboard.family.value_counts().to_dict() == dict.fromkeys(
        MODEL_FAMILIES, 2
    ) | {"stacked": 1, "early_stopped": 1}
    assert (
        list(leaderboard["rank"]) == list(range(1, 9))
        and leaderboard.validation_rmse.is_monotonic_increasing
    )
    assert np.allclose(
        leaderboard.holdout_rmse, leaderboard.reloaded_rmse, rtol=0, atol=1e-9
    )
    assert np.allclose(leaderboard.baseline_rmse, baseline) and set(
        leaderboard.n_train
    ) == {len(train)}
    assert (
        leaderboard.holdout_rmse[
            (leaderboard["rank"] == 1) | ~leaderboard.family.isin(MODEL_FAMILIES)
        ].max()
        <= 0.75 * baseline
    )


def test_boolean_and_categorical_features_improve_snowfall_predictions(
    run, train, baseline
):
    details = run(models.mixed_feature_search).set_index("feature")
    assert details.kind.to_dict() == dict(
        temp_range="number", freezing="boolean", wetness="category", station="category"
    )
    assert details.n_levels.dropna().to_dict() == {
        "freezing": 2,
        "wetness": 3,
        "station": train.station_id.nunique(),
    }
    assert (details.n_missing["wetness"], details.n_missing["station"]) == (
        train.prcp_in.isna().sum(),
        0,
    )
    assert details.holdout_rmse.max() < min(
        0.75 * baseline, *details.shuffled_rmse[["freezing", "wetness"]]
    )


def test_csv_holdout_rows_are_scored(run, history):
    df = run(models.weather_csv_predictions)
    ingested_df = df.drop(columns=["label", "split", "prediction"]).astype(object)
    expected = history.rows(weather.WEATHER_CSV_INGEST_SQL)
    assert_rows_equal(
        ingested_df.where(ingested_df.notna(), None).to_numpy().tolist(), expected
    )
    assert (df.prediction.isna() == (df.split == "train")).all()
    assert (df.split == "train").mean() == pytest.approx(
        0.8, abs=4 * (0.16 / len(df)) ** 0.5
    )
    scored_df = df.dropna(subset=["label", "prediction"])
    assert rms(scored_df.prediction - scored_df.label) <= 0.75 * rms(
        df.label[df.split == "train"].mean() - scored_df.label
    )


def test_precipitation_is_most_important_snow_day_feature(run):
    details = run(models.snow_day_leader_details).set_index("feature")
    assert (
        details.shuffled_auc.idxmin() == "prcp_in" and details.holdout_auc.min() >= 0.93
    )


def test_forecast_predicts_snow_on_wintry_days(run, incoming):
    df = run(models.snow_day_forecast).merge(
        incoming.drop_duplicates("row_id"), on="row_id"
    )
    assert len(df) == incoming.row_id.nunique()
    assert (
        df.snow_day[df.wintry].mean() > 0.9
        and df.snow_day[df.prcp_in == 0].mean() < 0.05
    )
