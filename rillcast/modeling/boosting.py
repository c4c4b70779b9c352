"""Gradient-boosted regression trees with early stopping."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.modeling.blends import build_weighted_ensemble
from rillcast.modeling.frame import FIT, VALIDATION, TrainingFrame
from rillcast.modeling.parallel import map_concurrently
from rillcast.operators.splitting import HOLDOUT
from rillcast.session import materialize, create_report_df

# MLlib's negative gradient is twice the residual, so any step size below 1 reduces the training error.
_STEP_SIZE = 0.4


@dataclass(frozen=True)
class BoostingStep:
    """The ensemble's RMSE on each split after a boosting iteration."""

    fit_rmse: float
    validation_rmse: float
    holdout_rmse: float | None


@dataclass(frozen=True)
class BoostedTrees:
    """Training history up to the stopping point. ``model`` contains the trees up to the best validation iteration.

    ``fits`` holds every batch of trained trees, paired with the residuals it was trained on.
    """

    frame: TrainingFrame
    fits: list[tuple[GBTRegressionModel, DataFrame]]
    validation_errors: list[float]
    model: PipelineModel

    @property
    def size(self) -> int:
        return _best_num_trees(self.validation_errors)

    @cached_property
    def steps(self) -> list[BoostingStep]:
        """Per-iteration errors. Fit and holdout RMSE are computed lazily because early stopping does not need them."""

        def evaluate_split(role: str) -> list[float | None]:
            return [
                error
                for model, residuals in self.fits
                for error in _rmse_per_iteration(model, residuals, self.frame, role)
            ]

        fit_errors, holdout_errors = map_concurrently(
            self.frame.spark, evaluate_split, (FIT, HOLDOUT)
        )
        return [
            BoostingStep(*step)
            for step in zip(fit_errors, self.validation_errors, holdout_errors)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a DataFrame with a ``features`` column."""
        return self.model.transform(df)

    def learning_curve(self) -> DataFrame:
        """Return the errors for each iteration, with the best iteration flagged as ``chosen``."""
        rows = [
            (
                iteration,
                step.fit_rmse,
                step.validation_rmse,
                step.holdout_rmse,
                iteration == self.size,
                self.frame.n_train,
            )
            for iteration, step in enumerate(self.steps, 1)
        ]
        error_fields = "fit_rmse double, validation_rmse double, holdout_rmse double"
        return create_report_df(
            self.frame.spark,
            rows,
            f"round int, {error_fields}, chosen boolean, n_train bigint",
        )


def _best_num_trees(errors: Sequence[float]) -> int:
    return 1 + int(np.argmin(errors))


def find_early_stopping_point(errors: Sequence[float], patience: int) -> int | None:
    """Return the tree count at which the best error has not improved for ``patience`` iterations, or None."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return index + 1
    return None


def fit_with_early_stopping(
    frame: TrainingFrame,
    max_trees: int = 30,
    patience: int = 3,
    depth: int = 3,
    trees_per_fit: int = 10,
) -> BoostedTrees:
    """Add trees until the validation error has not improved for ``patience`` consecutive iterations.

    MLlib supports neither early-stopping patience nor warm starts, so trees are trained in batches of ``trees_per_fit``,
    each on the residuals of the previous batches. The last retained batch is refitted to end at the best iteration.
    """
    if not frame.sizes[VALIDATION]:
        raise ValueError(
            "there are too few labelled rows to withhold any for validation"
        )
    booster = GBTRegressor(
        maxDepth=depth, maxBins=64, stepSize=_STEP_SIZE, seed=frame.seed
    )
    residuals = frame.examples.select("role", "features", "label")
    errors: list[float] = []
    fits: list[tuple[GBTRegressionModel, DataFrame]] = []
    while True:
        booster.setMaxIter(min(trees_per_fit, max_trees - len(errors)))
        model = booster.fit(residuals.filter(F.col("role") == FIT))
        fits.append((model, residuals))
        errors += _rmse_per_iteration(model, residuals, frame, VALIDATION)
        stop = find_early_stopping_point(errors, patience)
        if stop or len(errors) >= max_trees:
            break
        next_residuals = model.transform(residuals).withColumn(
            "label", F.expr("label - prediction")
        )
        residuals = materialize(next_residuals.drop("prediction"), "residuals")

    n_full_fits, remaining_trees = divmod(_best_num_trees(errors[:stop]), trees_per_fit)
    selected_models = [model for model, _ in fits[:n_full_fits]]
    if remaining_trees:
        selected_models.append(
            booster.setMaxIter(remaining_trees).fit(
                fits[n_full_fits][1].filter(F.col("role") == FIT)
            )
        )
    base_models = {
        f"fit_{index}_prediction": model for index, model in enumerate(selected_models)
    }
    return BoostedTrees(
        frame,
        fits,
        errors[:stop],
        build_weighted_ensemble(base_models, [1.0] * len(base_models)),
    )


def _rmse_per_iteration(
    model: GBTRegressionModel, residuals: DataFrame, frame: TrainingFrame, role: str
) -> list[float | None]:
    if not frame.sizes[role]:
        return [None] * model.getNumTrees
    return np.sqrt(
        model.evaluateEachIteration(residuals.filter(F.col("role") == role), "squared")
    ).tolist()
