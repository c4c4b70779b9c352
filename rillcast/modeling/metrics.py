"""Metrics for evaluating predictions against the ``label`` column."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.modeling.parallel import map_concurrently
from rillcast.session import cached

_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Metric(ABC):
    name: str
    higher_is_better: bool

    @abstractmethod
    def measure(self, predictions: DataFrame) -> float | None:
        """Compute the metric on an MLlib model's predictions."""

    @abstractmethod
    def measure_each(
        self, predictions: DataFrame, group_col: str, values: Sequence
    ) -> dict:
        """Compute the metric separately for each of the ``values`` of ``group_col``."""


@dataclass(frozen=True)
class AggregateMetric(Metric):
    """A metric computed by a single aggregate expression."""

    aggregate: Callable[[], Column]

    def measure(self, predictions: DataFrame) -> float | None:
        return predictions.agg(self.aggregate()).first()[0]

    def measure_each(
        self, predictions: DataFrame, group_col: str, values: Sequence
    ) -> dict:
        return dict.fromkeys(values) | dict(
            predictions.groupBy(group_col).agg(self.aggregate()).collect()
        )


@dataclass(frozen=True)
class AreaUnderCurve(Metric):
    """The area under a binary classifier's ROC or precision-recall curve, computed over all thresholds."""

    curve: str

    def measure(self, predictions: DataFrame) -> float | None:
        # Count labels not seen in training as misclassified by mapping them to the opposite of the prediction.
        binary_df = predictions.withColumn(
            "label", F.expr("if(label > 1, 1 - prediction, label)")
        )
        return BinaryClassificationEvaluator(metricName=self.curve, numBins=0).evaluate(
            binary_df
        )

    def measure_each(
        self, predictions: DataFrame, group_col: str, values: Sequence
    ) -> dict:
        with cached(
            predictions.select(group_col, "label", "prediction", "rawPrediction")
        ) as scored_df:
            group_dfs = [
                scored_df.filter(F.col(group_col).eqNullSafe(value)) for value in values
            ]
            return dict(
                zip(
                    values,
                    map_concurrently(scored_df.sparkSession, self.measure, group_dfs),
                )
            )


def _log_loss() -> Column:
    label_probability = F.get(
        vector_to_array(F.col("probability")), F.expr("int(label)")
    )
    return -F.avg(F.log(F.greatest(label_probability, F.lit(_MIN_PROBABILITY))))


_MSE_SQL = "avg(pow(prediction - label, 2))"

RMSE = AggregateMetric("rmse", False, lambda: F.expr(f"sqrt({_MSE_SQL})"))
MAE = AggregateMetric("mae", False, lambda: F.expr("avg(abs(prediction - label))"))
R2 = AggregateMetric(
    "r2", True, lambda: F.expr(f"1 - try_divide({_MSE_SQL}, var_pop(label))")
)
LOG_LOSS = AggregateMetric("log_loss", False, _log_loss)
ACCURACY = AggregateMetric(
    "accuracy", True, lambda: F.expr("avg(int(prediction = label))")
)
AUC = AreaUnderCurve("auc", True, "areaUnderROC")
AUCPR = AreaUnderCurve("aucpr", True, "areaUnderPR")
