"""Tests for model search, scoring, persistence and explanation on small synthetic datasets."""

from itertools import chain, repeat
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rillcast.modeling.boosting import (
    fit_with_early_stopping,
    find_early_stopping_point,
)
from rillcast.modeling.candidates import (
    BOOSTED,
    FOREST,
    LINEAR,
    REGRESSION,
    BINARY_CLASSIFICATION,
    Candidate,
    default_candidates,
)
from rillcast.modeling.explain import describe_leader, permute_holdout_features
from rillcast.modeling.frame import cached_training_frame
from rillcast.modeling.scoring import as_pipeline, score
from rillcast.modeling.search import leaderboard, save_leader, search_models
from rillcast.modeling.selection import select_model
from rillcast.modeling.store import ModelStore
from rillcast.operators.splitting import assign_split
from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows

SMALL_CANDIDATES = (
    Candidate(1, LINEAR, {"regParam": 0.01, "maxIter": 5}),
    Candidate(
        2, FOREST, {"numTrees": 3, "maxDepth": 3, "featureSubsetStrategy": "all"}
    ),
    Candidate(3, BOOSTED, {"maxIter": 2, "maxDepth": 2}),
    Candidate(4, LINEAR, {"regParam": 1.0}),
)
FEATURES = ["x", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    """Build a dataset where ``y`` is a step function of ``x``, with missing values in both, plus a noise feature."""
    return spark.range(1500).selectExpr(
        "id AS row_id",
        "if(id % 50 = 0, 'M', string(id % 30)) AS x",
        "string(pmod(hash(id), 100)) AS noise",
        "if(id % 97 = 0, 'T', string(if(id % 30 < 10, 5, 0) + pmod(hash(id, 1), 10) / 10)) AS y",
    )


@pytest.fixture(scope="module")
def search(table):
    with cached_training_frame(table, "y", FEATURES) as training_frame:
        yield search_models(training_frame, candidates=SMALL_CANDIDATES)


def get_validation_scores(search_result) -> list[tuple]:
    return [
        (card.model_id, pytest.approx(card.validation_score, rel=1e-12))
        for card in search_result.cards
    ]


def test_tree_model_ranks_first_on_step_function(search):
    rows = collect_rows(leaderboard(search))
    assert [row[0] for row in rows] == [1, 2, 3, 4] and [
        row[3] for row in rows
    ] == sorted(row[3] for row in rows)
    assert rows[0][2] != LINEAR and rows[0][4] < 0.6 * rows[-1][4]


def test_zero_time_budget_fits_one_model_per_family_independent_of_holdout_and_partitioning(
    table, search
):
    corrupted_df = table.withColumn(
        "y", F.when(assign_split("row_id") == "holdout", "999").otherwise(F.col("y"))
    )
    with cached_training_frame(
        corrupted_df.repartition(5), "y", FEATURES
    ) as training_frame:
        result = search_models(
            training_frame, max_runtime_secs=0, candidates=SMALL_CANDIDATES
        )
    assert [(card.model_id, card.validation_score) for card in result.cards] == [
        entry for entry in get_validation_scores(search) if entry[0] != "m04_linear"
    ]


def test_candidates_start_until_time_budget_expires(search):
    with patch("rillcast.modeling.search.time") as mock_time:
        mock_time.monotonic.side_effect = chain([0.0], repeat(4.99))
        assert (
            len(
                search_models(
                    search.frame, max_runtime_secs=5, candidates=SMALL_CANDIDATES[::3]
                ).cards
            )
            == 2
        )


def test_model_with_boolean_and_string_features_is_trained_saved_and_exported(
    spark, tmp_path
):
    df = spark.range(900).selectExpr(
        "id % 2 = 0 AS open",
        """element_at(array("it's", '7', NULL), int(id % 3) + 1) AS door""",
    )
    df = df.withColumn("y", F.expr("""3 * int(open) + 5 * int(door <=> "it's")"""))
    candidates = [Candidate(1, LINEAR, {"regParam": 1e-9})]
    selection = select_model(
        df, "y", ["door", "open"], str(tmp_path), candidates=candidates
    )
    correct_df = selection.holdout_predictions().filter("abs(prediction - y) < 1e-4")
    assert 100 < correct_df.count() == 900 - selection.frame.n_train

    store = ModelStore(spark, str(tmp_path))
    assert_rows_equal(store.details("m01_linear"), collect_rows(selection.leader))
    new_df = frame(
        spark,
        [(True, "it's"), (True, "unseen"), (False, None)],
        "open boolean, door string",
    )
    for scored_df in (
        score(store.load("m01_linear"), new_df),
        as_pipeline(selection.model).transform(new_df),
    ):
        assert [row.prediction for row in scored_df.collect()] == pytest.approx(
            [8, 3, 0], abs=1e-4
        )


def test_holdout_only_class_counts_as_misclassified(table):
    label = F.when(assign_split("row_id") == "holdout", "new").otherwise(
        F.expr("string(row_id % 30 < 10)")
    )
    with cached_training_frame(
        table.withColumn("kind", label), "kind", FEATURES, categorical=True
    ) as training_frame:
        leaderboard_df = leaderboard(
            search_models(training_frame, "accuracy", candidates=SMALL_CANDIDATES[:1])
        )
    assert (
        training_frame.n_labelled == 1500
        and leaderboard_df.first().holdout_accuracy == 0
    )


def test_search_is_deterministic_after_cache_recomputation(search):
    search.frame.examples.unpersist(blocking=True).persist()
    rerun = search_models(search.frame, candidates=SMALL_CANDIDATES)
    assert [
        (card.model_id, card.validation_score) for card in rerun.cards
    ] == get_validation_scores(search)


def test_resumed_search_fits_only_missing_or_stale_models(
    spark, tmp_path, table, search
):
    journal = ModelStore(spark, str(tmp_path))
    search_models(
        search.frame, max_models=2, candidates=SMALL_CANDIDATES, journal=journal
    )
    resumed = search_models(search.frame, candidates=SMALL_CANDIDATES, journal=journal)
    assert set(resumed.fitted) == {"m03_boosted", "m04_linear"}
    assert {card.candidate.number: card.run for card in resumed.cards} == {
        1: 1,
        2: 1,
        3: 2,
        4: 2,
    }
    assert_rows_equal(leaderboard(resumed), collect_rows(leaderboard(search)))
    with cached_training_frame(
        table.filter("row_id > 9"), "y", FEATURES
    ) as filtered_frame:
        assert set(
            search_models(
                filtered_frame,
                max_models=1,
                candidates=SMALL_CANDIDATES,
                journal=journal,
            ).fitted
        ) == {"m01_linear"}


def test_saved_model_preserves_predictions_and_second_save_overwrites(
    spark, tmp_path, table, search
):
    store = ModelStore(spark, str(tmp_path))
    assert_rows_equal(
        score(store.load(save_leader(search, str(tmp_path))), table),
        collect_rows(score(search.leader, table)),
    )
    with cached_training_frame(
        table.withColumn("y", F.lit("7")), "y", FEATURES
    ) as constant_frame:
        model_id = save_leader(
            search_models(constant_frame, candidates=[search.leader.card.candidate]),
            str(tmp_path),
        )
    assert_rows_equal(
        score(store.load(model_id), table).select("prediction").distinct(), [(7.0,)]
    )


def test_missing_features_are_imputed_with_training_means(spark, search):
    mean = search.frame.preparation.means["x"]
    df = frame(
        spark, [("M", "1"), (None, "1"), (repr(mean), "1")], "x string, noise string"
    )
    linear_model = search.model(
        next(card for card in search.cards if card.model_id == "m01_linear")
    )
    raw_values, _, imputed_counts, predictions = zip(
        *collect_rows(score(linear_model, df))
    )
    assert (
        raw_values == ("M", None, repr(mean))
        and imputed_counts == (1, 1, 0)
        and len(set(predictions)) == 1
    )


def test_holdout_features_are_permuted_one_at_a_time(search):
    variants = {}
    for row in permute_holdout_features(search.frame).collect():
        variants.setdefault(row.shuffled, []).append(
            (row.label, *row.features.toArray())
        )
    original, permuted = variants[None], variants["x"]
    assert sorted(row[1] for row in permuted) == sorted(row[1] for row in original)
    assert sorted(row[::2] for row in permuted) == sorted(row[::2] for row in original)
    assert (
        abs(np.corrcoef(np.array(permuted).T)[0, 1])
        < 0.2
        < abs(np.corrcoef(np.array(original).T)[0, 1])
    )


def test_multiclass_predictions_use_class_names(table):
    multiclass_df = table.withColumn(
        "kind",
        F.expr("element_at(array('low', 'mid', 'top'), int(row_id % 30 div 10) + 1)"),
    )
    with cached_training_frame(
        multiclass_df, "kind", FEATURES, categorical=True
    ) as training_frame:
        result = search_models(
            training_frame, max_runtime_secs=0, candidates=SMALL_CANDIDATES
        )
        details = {row.feature: row for row in describe_leader(result).collect()}
    assert [card.model_id for card in result.cards] == ["m02_forest", "m01_linear"]
    assert details["x"].shuffled_log_loss > 2 * details["x"].holdout_log_loss
    scored_df = score(result.leader, multiclass_df)
    assert scored_df.agg(F.expr("avg(int(prediction = kind))")).first()[0] > 0.95
    pipeline_scored_df = (
        as_pipeline(result.leader)
        .transform(multiclass_df)
        .select("row_id", "predicted_class")
    )
    assert_rows_equal(
        pipeline_scored_df, collect_rows(scored_df.select("row_id", "prediction"))
    )


@pytest.mark.parametrize("metric", ["mae", "r2"])
def test_metric_is_configurable(search, metric):
    result = search_models(search.frame, metric, candidates=SMALL_CANDIDATES[::3])
    validation_df = score(
        result.leader, search.frame.rows.filter("role = 'validation'")
    )
    assert (
        result.leader.card.model_id == "m01_linear"
        and f"holdout_{metric}" in leaderboard(result).columns
    )
    expected = RegressionEvaluator(metricName=metric).evaluate(validation_df)
    assert result.leader.card.validation_score == pytest.approx(expected)


def test_default_candidates_are_deterministic_distinct_and_valid(spark):
    candidates = default_candidates(seed=1)
    assert candidates == default_candidates(seed=1) != default_candidates(seed=2)
    assert [candidate.family for candidate in candidates] == [
        LINEAR,
        FOREST,
        BOOSTED,
    ] * (len(candidates) // 3)
    assert len({str(candidate.settings) for candidate in candidates}) == len(candidates)
    for problem_type in (REGRESSION, BINARY_CLASSIFICATION):
        for candidate in candidates:
            problem_type.families[candidate.family][0](**candidate.settings).copy()


def test_rejects_metric_incompatible_with_label_type(search):
    with pytest.raises(ValueError, match="rmse"):
        search_models(search.frame, "auc")


def test_describe_leader_supports_classifier_after_observed_query(spark, table):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    with cached_training_frame(
        table.withColumn("low", F.expr("row_id % 30 < 10")), "low", FEATURES
    ) as training_frame:
        details = {
            row.feature: row
            for row in describe_leader(
                search_models(training_frame, candidates=SMALL_CANDIDATES[:2])
            ).collect()
        }
    assert details["x"].shuffled_auc < 0.65 and details["noise"].shuffled_auc > 0.95


def test_search_rejects_unlabelled_or_single_class_data(table):
    for label, expected_error in [
        (F.lit("T"), "no labelled"),
        (F.lit(True), "two classes"),
    ]:
        with cached_training_frame(
            table.withColumn("y", label), "y", FEATURES
        ) as training_frame:
            with pytest.raises(ValueError, match=expected_error):
                search_models(training_frame)


def test_incrementally_boosted_model_matches_reported_holdout_rmse(search):
    model = fit_with_early_stopping(search.frame, max_trees=5, depth=1, trees_per_fit=2)
    scored_df = model.transform(search.frame.holdout_rows())
    assert model.size > 2
    assert RegressionEvaluator().evaluate(scored_df) == pytest.approx(
        model.steps[model.size - 1].holdout_rmse
    )


@pytest.mark.parametrize(
    ("errors", "stop"),
    [
        ([3, 2, 1], None),
        ([3, 3, 3], None),
        ([3, 3, 3, 3, 1], 4),
        ([3, 4, 4, 2, 2, 5, 2, 1], 7),
    ],
)
def test_early_stopping_patience_counts_trees_without_improvement(errors, stop):
    assert find_early_stopping_point(errors, patience=3) == stop
