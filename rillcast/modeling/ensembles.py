"""Random forest depth tuning and ensembling of model search results for regression."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from rillcast.modeling import memory
from rillcast.modeling.blends import build_weighted_ensemble
from rillcast.modeling.boosting import fit_with_early_stopping
from rillcast.modeling.candidates import EARLY_STOPPED, STACKED
from rillcast.modeling.frame import FIT, VALIDATION, TrainingFrame
from rillcast.modeling.metrics import RMSE
from rillcast.modeling.parallel import map_concurrently
from rillcast.modeling.search import (
    Search,
    baseline_rmse,
    search_models,
    estimate_tree_row_bytes,
)
from rillcast.operators.moments import Moments, compute_moments
from rillcast.operators.splitting import HOLDOUT, TRAIN
from rillcast.session import create_report_df


def evaluate_forest_depths(
    frame: TrainingFrame, depths: Sequence[int], trees: int = 20
) -> DataFrame:
    """Fit one random forest per depth on the full training set and report training and holdout RMSE."""
    train_df = frame.part(FIT, VALIDATION)
    shared_stats = (baseline_rmse(frame), frame.n_train, frame.sizes[HOLDOUT])

    def evaluate_depth(depth: int) -> tuple:
        forest = RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            maxBins=64,
            featureSubsetStrategy="0.6",
            seed=frame.seed,
        ).fit(train_df)
        rmse_by_split = RMSE.measure_each(
            forest.transform(frame.examples), "split", [TRAIN, HOLDOUT]
        )
        return depth, trees, rmse_by_split[TRAIN], rmse_by_split[HOLDOUT], *shared_stats

    schema = (
        "max_depth int, n_trees int, train_rmse double, holdout_rmse double, baseline_rmse double, "
        "n_train bigint, n_holdout bigint"
    )
    return create_report_df(
        frame.spark, map_concurrently(frame.spark, evaluate_depth, depths), schema
    )


def stack_models(search: Search) -> PipelineModel:
    """Stack the best regressor from each model family, fitting the weights on validation predictions.

    The ensemble adds a ``FAMILY_prediction`` column per base model and a final ``prediction`` column.
    """
    best_by_family = {card.candidate.family: card for card in reversed(search.cards)}
    base_models = {
        f"{family}_prediction": search.model(card).fitted
        for family, card in best_by_family.items()
    }
    mean_ensemble = build_weighted_ensemble(
        base_models, [1 / len(base_models)] * len(base_models)
    )
    if moments := compute_moments(
        mean_ensemble.transform(search.frame.part(VALIDATION)), [*base_models, "label"]
    ):
        intercept, weights = fit_non_negative_blend(moments)
        return build_weighted_ensemble(base_models, weights, intercept)
    return mean_ensemble


def with_ensembles(search: Search) -> Search:
    """Extend a regression search with a stacked ensemble and a boosted model trained with early stopping.

    The stack uses the last candidate from each model family. Both models are tuned on an inner validation split,
    so the search's validation set still gives a fair comparison of all models.
    """
    inner_frame = search.frame.without_validation_rows()
    sorted_candidates = sorted(
        (card.candidate for card in search.cards),
        key=lambda candidate: candidate.number,
    )
    members = list(
        {candidate.family: candidate for candidate in sorted_candidates}.values()
    )
    builders = [
        lambda: stack_models(search_models(inner_frame, candidates=members)),
        lambda: fit_with_early_stopping(inner_frame),
    ]
    if (
        sum(estimate_tree_row_bytes(inner_frame, members))
        + memory.estimate_booster_row_bytes(len(inner_frame.preparation.inputs))
        <= inner_frame.room()
    ):
        stacked_model, booster = map_concurrently(
            inner_frame.spark, lambda build: build(), builders
        )
    else:
        stacked_model, booster = (build() for build in builders)
    search_with_stack = search.including(
        STACKED, {"members": [member.model_id for member in members]}, stacked_model
    )
    return search_with_stack.including(
        EARLY_STOPPED, {"trees": booster.size}, booster.model
    )


def fit_non_negative_blend(rows: Moments) -> tuple[float, list[float]]:
    """Return the intercept and non-negative least-squares weights that predict the last column from the others.

    The optimum is the ordinary least-squares fit on some subset of the predictors, so all subsets are searched.
    This is only practical for a small number of predictors.
    """
    cov_xx = rows.covariance[:-1, :-1]
    cov_xy = rows.covariance[:-1, -1]
    best_weights = np.zeros(len(cov_xy))
    for size in range(1, len(cov_xy) + 1):
        for subset in map(list, combinations(range(len(cov_xy)), size)):
            weights = np.zeros(len(cov_xy))
            weights[subset] = np.linalg.lstsq(
                cov_xx[np.ix_(subset, subset)], cov_xy[subset]
            )[0]
            if weights.min() >= 0 and weights @ cov_xy > best_weights @ cov_xy:
                best_weights = weights
    return float(rows.mean[-1] - best_weights @ rows.mean[:-1]), best_weights.tolist()
