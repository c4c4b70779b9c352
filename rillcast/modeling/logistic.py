"""L2-regularised logistic regression, fitted to convergence for reproducible results."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.modeling.frame import TrainingFrame
from rillcast.operators.splitting import HOLDOUT, TRAIN
from rillcast.session import create_report_df

_REPORT_SCHEMA = (
    "intercept double, coefficients array<double>, objective double, holdout_log_loss double, "
    "n_train bigint, n_positive bigint"
)

# Compute log loss from the log odds, which avoids overflow and needs no clipping.
_LOG_LOSS_SQL = (
    "avg(greatest(_log_odds, 0) + log1p(exp(-abs(_log_odds))) - label * _log_odds)"
)


def fit_logistic(frame: TrainingFrame, l2: float = 0.01) -> DataFrame:
    """Fit a logistic regression by minimising mean log loss + ``l2 / 2 * sum(b^2)`` on standardised features.

    Return a one-row report, or an empty one if the label does not have exactly two classes.
    """
    if len(frame.classes or ()) != 2:
        return create_report_df(frame.spark, [], _REPORT_SCHEMA)

    scaled_df = _standardise_features(frame)
    estimator = LogisticRegression(
        regParam=l2, standardization=False, tol=1e-10, maxIter=500
    )
    model = estimator.fit(
        frame.preparation.assemble(scaled_df.filter(F.col("split") == TRAIN))
    )
    coefficients = model.coefficients.toArray().tolist()

    terms = (
        F.col(name) * coef
        for name, coef in zip(frame.preparation.features, coefficients)
    )
    scored_df = scaled_df.withColumn("_log_odds", sum(terms, F.lit(model.intercept)))
    losses = dict(scored_df.groupBy("split").agg(F.expr(_LOG_LOSS_SQL)).collect())
    objective = losses[TRAIN] + l2 / 2 * sum(coef**2 for coef in coefficients)
    row = (
        model.intercept,
        coefficients,
        objective,
        losses.get(HOLDOUT),
        frame.n_train,
        int(frame.label_sum),
    )
    return create_report_df(frame.spark, [row], _REPORT_SCHEMA)


def _standardise_features(frame: TrainingFrame) -> DataFrame:
    """Standardise by the training mean and population standard deviation (MLlib uses the sample standard deviation)."""
    means = frame.preparation.means
    scaled_cols = {
        name: (F.col(name) - means[name]) / (stddev or 1)
        for name, stddev in zip(means, frame.deviations())
    }
    return frame.examples.drop("features").withColumns(scaled_cols)
