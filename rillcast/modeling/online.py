"""Online ridge regression with prequential (test-then-train) evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.modeling.linear import LinearModel, parse_complete_rows, fit_linear
from rillcast.operators.moments import (
    Moments,
    compute_grouped_moments,
    merge_imputed_moments,
)
from rillcast.session import create_report_df
from rillcast.storage.commits import CommitFolder, Delivery
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import write_batches


class StreamingRidge:
    """A ridge regression evaluated on each micro-batch's complete rows, then refitted on all rows seen so far.

    Cumulative moments are saved with the model, so no micro-batch is read twice and the result matches a
    batch fit. ``period`` labels each micro-batch with a small integer, such as the ingestion year.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label: str,
        features: Sequence[str],
        period: Column,
        penalty: float = 0.01,
    ):
        self._spark = spark
        self._versions = CommitFolder(spark, path)
        self._columns = [*features, label]
        self._period = period
        self._penalty = penalty

    def follow(
        self, stream_df: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> Job:
        """Update the model from each micro-batch of a stream of raw rows."""
        complete_df = parse_complete_rows(
            stream_df, self._columns, self._period.alias("_period")
        )
        return write_batches(complete_df, self._update, "append", checkpoint, trigger)

    def model(self) -> LinearModel | None:
        """Return the latest saved model, or None if no complete rows have been processed."""
        moments = self._seen()
        return fit_linear(moments, self._penalty) if moments else None

    def history(self) -> DataFrame:
        """Report the prior model's RMSE on each micro-batch and the refitted model's RMSE on all rows so far."""
        rows = [version.facts["report"] for version in self._versions.history()]
        schema = "period int, batch_rows bigint, rows_seen bigint, prior_rmse double, fit_rmse double"
        return create_report_df(self._spark, rows, schema)

    def _seen(self) -> Moments | None:
        version = self._versions.latest()
        return Moments.from_json(version.facts["moments"]) if version else None

    def _update(self, batch_df: DataFrame, write_id: Delivery) -> bool:
        moments_by_period = compute_grouped_moments(
            batch_df, self._columns, F.col("_period")
        )
        if not moments_by_period:
            return True
        batch_moments = merge_imputed_moments(
            [moments_by_period[period] for period in sorted(moments_by_period)]
        )
        prior_moments = self._seen()
        total_moments = (
            prior_moments + batch_moments if prior_moments else batch_moments
        )
        prior_rmse = (
            fit_linear(prior_moments, self._penalty).rmse(batch_moments)
            if prior_moments
            else None
        )
        model = fit_linear(total_moments, self._penalty)
        metadata = {
            "intercept": model.intercept,
            "coefficients": dict(zip(self._columns, model.coefficients.tolist())),
            "moments": total_moments.to_json(),
            "report": [
                max(moments_by_period),
                batch_moments.count,
                total_moments.count,
                prior_rmse,
                model.rmse(total_moments),
            ],
        }
        self._versions.add(lambda folder: metadata, write_id)
        return True
