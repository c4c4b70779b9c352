"""Score new data with a trained model and evaluate its predictions."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.modeling.frame import TrainingFrame
from rillcast.modeling.metrics import MAE, RMSE
from rillcast.modeling.preparation import parse_feature_sql
from rillcast.modeling.store import ModelStore, TrainedModel
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import append_events


def score(model: TrainedModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Add the predicted value or class, and ``n_imputed``, to a raw batch or streaming DataFrame.

    Missing or invalid numeric features are imputed with their training means. Input columns pass through unchanged.
    """
    preparation = model.card.preparation
    classes = model.card.classes
    scored_df = model.fitted.transform(
        preparation.apply(
            df.select(F.expr("struct(*) AS _input"), *preparation.features)
        )
    )
    prediction = (
        F.get(F.lit(classes), F.expr("int(prediction)"))
        if classes
        else F.col("prediction")
    )
    passthrough_cols = [
        F.col("_input")[name].alias(name)
        for name in df.columns
        if name not in ("n_imputed", output)
    ]
    return scored_df.select(*passthrough_cols, "n_imputed", prediction.alias(output))


def score_stream(
    stream_df: DataFrame,
    store_path: str,
    model_id: str,
    output_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Score a stream with a saved model and append each scored row exactly once to a Parquet directory."""
    model = ModelStore(stream_df.sparkSession, store_path).load(model_id)
    return append_events(score(model, stream_df), output_path, checkpoint, trigger)


def as_pipeline(model: TrainedModel) -> PipelineModel:
    """Convert a model to a pipeline of built-in MLlib stages that any Spark application can load to score raw rows.

    The pipeline adds ``prediction`` and, for a classifier, ``predicted_class``.
    """
    preparation = model.card.preparation
    classes = model.card.classes
    feature_exprs = {
        name: parse_feature_sql(name, kind) for name, kind in preparation.kinds.items()
    }
    feature_exprs |= {
        name: f"coalesce({feature_exprs[name]}, {mean!r}D)"
        for name, mean in preparation.means.items()
    }
    inputs = {
        f"input_{i}": encoded.sql(feature_exprs[encoded.feature])
        for i, encoded in enumerate(preparation.inputs)
    }
    projection = ", ".join(f"{expr} AS {name}" for name, expr in inputs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        model.fitted,
    ]
    if classes:
        stages.append(
            IndexToString(
                inputCol="prediction", outputCol="predicted_class", labels=classes
            )
        )
    return PipelineModel(stages)


def evaluate_holdout(
    model: TrainedModel, frame: TrainingFrame, group_col: str
) -> DataFrame:
    """Evaluate a regression model on the holdout split against a training-mean baseline.

    Return one row per group, plus an overall row in which ``group_col`` is null.
    """
    predictions = model.fitted.transform(frame.holdout_rows()).withColumn(
        "baseline", F.lit(frame.label_mean)
    )
    return predictions.rollup(group_col).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(label) AS actual_mean"),
        F.expr("sqrt(avg(pow(baseline - label, 2))) AS baseline_rmse"),
        RMSE.aggregate().alias("rmse"),
        MAE.aggregate().alias("mae"),
        F.expr("avg(prediction - label) AS bias"),
    )
