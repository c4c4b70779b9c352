"""Test that model search avoids redundant work without changing the models, using a small synthetic table."""

from unittest.mock import patch

import pytest
from pyspark.ml.regression import GBTRegressionModel

from rillcast.modeling import forests, memory
from rillcast.modeling.boosting import fit_with_early_stopping
from rillcast.modeling.candidates import (
    BOOSTED,
    FOREST,
    LINEAR,
    REGRESSION,
    Candidate,
    ProblemType,
)
from rillcast.modeling.frame import (
    FIT,
    VALIDATION,
    cached_training_frame,
    prepare_training_frame,
)
from rillcast.modeling.metrics import RMSE, AggregateMetric
from rillcast.modeling.search import leaderboard, search_models
from rillcast.modeling.weather import SNOW_FEATURES
from rillcast.plans import models

FEATURES = ["a", "b", "c"]


def forest(number: int, max_depth: int, **params) -> Candidate:
    return Candidate(
        number,
        FOREST,
        {
            "numTrees": 6,
            "maxDepth": max_depth,
            "featureSubsetStrategy": "0.6",
            **params,
        },
    )


def trees(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


@pytest.fixture(scope="module")
def table(spark):
    random_exprs = [
        f"pmod(hash(id, '{name}'), 50) AS {name}" for name in (*FEATURES, "noise")
    ]
    amount_expr = "(a + b * int(c > 20) + noise div 4)"
    df = spark.range(1200).selectExpr("id AS row_id", *random_exprs)
    return df.selectExpr(
        "*", f"{amount_expr} AS amount", f"string({amount_expr} div 40) AS kind"
    )


@pytest.fixture(scope="module")
def prepared(table):
    with cached_training_frame(table, "amount", FEATURES) as frame:
        yield frame


@pytest.fixture
def many_tasks(spark):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    with patch("rillcast.modeling.frame._fitting_tasks", return_value=num_tasks):
        yield num_tasks


def test_deep_forest_caches_node_ids_only_if_memory_allows_and_trees_match(prepared):
    default_model = search_models(prepared, candidates=[forest(1, 8)]).leader.fitted
    with patch.object(memory, "storage_bytes", return_value=1000):
        low_memory_model = search_models(
            prepared, candidates=[forest(1, 8)]
        ).leader.fitted
    assert default_model.getCacheNodeIds() and not low_memory_model.getCacheNodeIds()
    assert trees(default_model) == trees(low_memory_model)


def test_reloaded_models_score_raw_holdout_without_resplitting_source(
    spark, table, tmp_path
):
    feature_exprs = [
        f"string({FEATURES[i % 3]}) AS {name}" for i, name in enumerate(SNOW_FEATURES)
    ]
    table.selectExpr(
        "row_id", "string(amount) AS snow_in", *feature_exprs
    ).write.parquet(f"{tmp_path}/weather_days.parquet")
    with (
        patch.object(
            models,
            "_search",
            lambda frame: search_models(frame, candidates=[Candidate(1, LINEAR, {})]),
        ),
        patch.object(models.ensembles, "with_ensembles", lambda search: search),
        patch.object(models, "score", wraps=models.score) as score_spy,
    ):
        [entry] = models.snow_full_leaderboard(spark, str(tmp_path)).collect()
    holdout_df = score_spy.call_args.args[1]
    assert not any("weather_days" in file for file in holdout_df.inputFiles())
    assert dict(holdout_df.dtypes)["tmax_f"] == "string"
    assert entry.reloaded_rmse == pytest.approx(entry.holdout_rmse, abs=1e-9)


@pytest.mark.parametrize("label", ["amount", "kind"])
def test_forests_differing_only_in_depth_share_one_fit_and_match_separate_fits(
    table, label
):
    candidates = [forest(1, 3), forest(2, 5)]
    with cached_training_frame(
        table, label, FEATURES, categorical=label == "kind"
    ) as frame:
        baseline_search = search_models(frame, candidates=candidates)
        with (
            patch.object(forests, "FEWEST_ROWS_TO_CUT", 0),
            patch.object(
                ProblemType, "fit", autospec=True, side_effect=ProblemType.fit
            ) as fit_spy,
        ):
            shared_fit_search = search_models(frame, candidates=candidates)
    assert fit_spy.call_count == 1 and shared_fit_search.cards == baseline_search.cards
    truncated_model = shared_fit_search.fitted["m01_forest"]
    baseline_model = baseline_search.fitted["m01_forest"]
    assert (
        trees(truncated_model) == trees(baseline_model)
        and truncated_model.getMaxDepth() == 3
    )
    assert truncated_model.featureImportances == baseline_model.featureImportances


def test_forest_truncation_is_skipped_when_upper_levels_could_differ(prepared):
    different_params = [forest(1, 3), forest(2, 5, maxBins=16)]
    memory_limited = [forest(1, 9, maxMemoryInMB=1), forest(2, 10, maxMemoryInMB=1)]
    with patch.object(forests, "FEWEST_ROWS_TO_CUT", 0):
        for pair in (different_params, memory_limited):
            assert (
                forests.find_truncation_source(REGRESSION, pair[0], pair, prepared)
                is pair[0]
            )


def test_low_memory_search_persists_to_disk_and_fits_trees_sequentially_with_same_results(
    table, prepared
):
    candidates = [forest(1, 3), Candidate(2, BOOSTED, {"maxIter": 2, "maxDepth": 2})]
    events, original_fit = [], ProblemType.fit

    def fit_spy(*args, **kwargs):
        events.append("start")
        model = original_fit(*args, **kwargs)
        events.append("end")
        return model

    with (
        patch.object(memory, "storage_bytes", return_value=1000),
        patch.object(ProblemType, "fit", fit_spy),
        cached_training_frame(table, "amount", FEATURES) as frame,
    ):
        low_memory_search = search_models(frame, candidates=candidates)
        assert (
            prepared.examples.storageLevel.useMemory
            and not frame.examples.storageLevel.useMemory
        )
    assert events == ["start", "end"] * 2
    assert (
        low_memory_search.cards == search_models(prepared, candidates=candidates).cards
    )


def test_linear_fits_and_scoring_use_one_task_per_core_while_trees_keep_partitioning(
    spark, table, many_tasks
):
    candidates = [Candidate(1, LINEAR, {}), forest(2, 2)]
    num_cores = spark.sparkContext.defaultParallelism
    with cached_training_frame(table, "amount", FEATURES) as frame:
        with (
            patch.object(
                ProblemType, "fit", autospec=True, side_effect=ProblemType.fit
            ) as fit_spy,
            patch.object(
                AggregateMetric,
                "measure",
                autospec=True,
                side_effect=AggregateMetric.measure,
            ) as measure_spy,
        ):
            search = search_models(frame, candidates=candidates)
            leaderboard(search)
        partition_counts = {
            call.args[1].family: call.args[2].rdd.getNumPartitions()
            for call in fit_spy.call_args_list
        }
        assert partition_counts == {LINEAR: num_cores, FOREST: many_tasks}
        assert [
            call.args[1].rdd.getNumPartitions() for call in measure_spy.call_args_list
        ] == [num_cores] * 4
        for card in search.cards:
            baseline_df = REGRESSION.fit(
                card.candidate, frame.part(FIT), frame.seed
            ).transform(frame.part(VALIDATION))
            assert card.validation_score == pytest.approx(
                RMSE.measure(baseline_df), rel=1e-12
            )


def test_early_stopping_scores_only_validation_rows_until_learning_curve_is_requested(
    prepared,
):
    original_evaluate = GBTRegressionModel.evaluateEachIteration
    with patch.object(
        GBTRegressionModel,
        "evaluateEachIteration",
        autospec=True,
        side_effect=original_evaluate,
    ) as evaluate_spy:
        model = fit_with_early_stopping(prepared, max_trees=3, depth=1, trees_per_fit=2)
    assert [call.args[1].count() for call in evaluate_spy.call_args_list] == [
        prepared.sizes[VALIDATION]
    ] * 2
    best_step = model.steps[model.size - 1]
    rmse_by_split = RMSE.measure_each(
        model.transform(prepared.examples), "role", list(prepared.sizes)
    )
    assert len(model.steps) == 3
    assert [
        best_step.fit_rmse,
        best_step.validation_rmse,
        best_step.holdout_rmse,
    ] == pytest.approx(list(rmse_by_split.values()))


def test_level_counts_from_stored_rows_exclude_imputed_values(table):
    feature_exprs = {
        "both": "if(a < 5, NULL, b < 20)",
        "always": "if(a < 5, NULL, true)",
        "unknown": "boolean(NULL)",
        "code": "if(a < 5, NULL, string(a))",
    }
    df = table.selectExpr(
        "row_id",
        "amount",
        *(f"{expr} AS `{name}`" for name, expr in feature_exprs.items()),
    )
    frame = prepare_training_frame(
        df, "amount", list(feature_exprs), categories=["code"], stored=True
    )
    assert frame.level_counts() == {"both": 2, "always": 1, "unknown": 0, "code": 45}


def test_tree_level_histograms_are_merged_with_one_task_per_core(
    spark, table, many_tasks
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    original_parallelism = sc.getConf().get("spark.default.parallelism")
    with cached_training_frame(table, "amount", FEATURES) as frame:
        REGRESSION.fit(forest(1, 2), frame.part(FIT), frame.seed)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    last_level_job = tracker.getJobInfo(
        max(tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id")))
    )
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in sorted(last_level_job.stageIds)[-2:]
    ]
    assert task_counts == [many_tasks, sc.defaultParallelism]
    assert sc.getConf().get("spark.default.parallelism") == original_parallelism
