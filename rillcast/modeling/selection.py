"""End-to-end model selection: split, search, report and save."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from rillcast.modeling.explain import describe_leader
from rillcast.modeling.frame import TrainingFrame, cached_training_frame
from rillcast.modeling.parallel import map_concurrently
from rillcast.modeling.scoring import score
from rillcast.modeling.search import (
    baseline_rmse,
    leaderboard,
    save_leader,
    search_models,
)
from rillcast.modeling.store import TrainedModel
from rillcast.operators.splitting import HOLDOUT, split_train_holdout, with_content_key


@dataclass(frozen=True)
class Selection:
    """The result of model selection. ``rows`` holds all input rows, labelled or not, with their key and ``split``."""

    leaderboard: DataFrame
    leader: DataFrame
    model: TrainedModel
    frame: TrainingFrame
    rows: DataFrame

    @property
    def model_id(self) -> str:
        return self.model.card.model_id

    def holdout_predictions(self) -> DataFrame:
        """Score all rows in the holdout set."""
        return score(self.model, self.rows.filter(F.col("split") == HOLDOUT))


def select_model(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    models: str,
    key: str | None = None,
    categorical: bool = False,
    numbers: Sequence[str] = (),
    keep: Sequence[str] = (),
    **search_options,
) -> Selection:
    """Hold out 20% of the rows, train models for ``label`` on the rest, and save the best one with its details.

    Features that are neither numeric nor boolean are treated as categorical, except the string columns in ``numbers``,
    which hold numeric values. Without a ``key``, rows are split on a content key derived from the label, the features
    and the ``keep`` columns. ``search_options`` are passed to :func:`search_models`.
    """
    if key is None:
        key = "content_key"
        rows = with_content_key(rows.select(*keep, label, *features), key)
    numeric_or_bool = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    categories = [name for name in features if name not in (*numeric_or_bool, *numbers)]
    with cached_training_frame(
        rows, label, features, key, categorical=categorical, categories=categories
    ) as frame:
        search = search_models(frame, **search_options)
        ranking_df, leader_df = map_concurrently(
            frame.spark, lambda fn: fn(search), [leaderboard, describe_leader]
        )
        if frame.classes is None:
            ranking_df = ranking_df.withColumn(
                "baseline_rmse", F.lit(baseline_rmse(frame)).cast("double")
            )
    save_leader(search, models, leader_df)
    ranking_df = ranking_df.selectExpr(
        "*", f"{frame.n_labelled}L AS n_labelled", f"{frame.n_train}L AS n_train"
    )
    return Selection(
        ranking_df, leader_df, search.leader, frame, split_train_holdout(rows, key=key)
    )
