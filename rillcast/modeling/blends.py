"""Combine regression models into a weighted ensemble."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer


def build_weighted_ensemble(
    base_models: Mapping[str, Model], weights: Sequence[float], intercept: float = 0.0
) -> PipelineModel:
    """Build a pipeline that adds a named column per model, and their weighted sum plus intercept as ``prediction``.

    The pipeline uses only built-in MLlib stages, so it can be saved, loaded and applied like any other model.
    """
    terms = " + ".join(
        f"{weight!r}D * {name}"
        for name, weight in zip(base_models, weights, strict=True)
    )
    weighted_sum = SQLTransformer(
        statement=f"SELECT *, {intercept!r}D + {terms} AS prediction FROM __THIS__"
    )
    return PipelineModel(
        [
            *(
                model.copy().setPredictionCol(name)
                for name, model in base_models.items()
            ),
            weighted_sum,
        ]
    )
