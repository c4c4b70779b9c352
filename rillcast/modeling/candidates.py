"""Candidate models for hyperparameter search, and evaluation metrics for each problem type."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame

from rillcast.modeling.metrics import (
    ACCURACY,
    AUC,
    AUCPR,
    LOG_LOSS,
    MAE,
    R2,
    RMSE,
    Metric,
)

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"
# Models of these two families are pipelines of several MLlib models.
STACKED = "stacked"
EARLY_STOPPED = "early_stopped"


@dataclass(frozen=True)
class Candidate:
    """A model family and its MLlib hyperparameters."""

    number: int
    family: str
    settings: Mapping[str, object]

    @property
    def model_id(self) -> str:
        return f"m{self.number:02}_{self.family}"


# Start with a fast model from each family so that a search with a small time budget still compares all three.
CANDIDATES = (
    Candidate(1, LINEAR, {"regParam": 0.01, "maxIter": 25}),
    Candidate(
        2,
        FOREST,
        {"numTrees": 20, "maxDepth": 6, "maxBins": 64, "featureSubsetStrategy": "0.6"},
    ),
    Candidate(
        3, BOOSTED, {"maxIter": 6, "maxDepth": 4, "maxBins": 64, "stepSize": 0.3}
    ),
    Candidate(4, LINEAR, {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 50}),
    Candidate(
        5,
        FOREST,
        {"numTrees": 20, "maxDepth": 8, "maxBins": 64, "featureSubsetStrategy": "0.6"},
    ),
    Candidate(
        6, BOOSTED, {"maxIter": 8, "maxDepth": 5, "maxBins": 64, "stepSize": 0.2}
    ),
    Candidate(7, LINEAR, {"regParam": 0.0001, "maxIter": 100}),
    Candidate(
        8,
        FOREST,
        {
            "numTrees": 60,
            "maxDepth": 10,
            "maxBins": 128,
            "featureSubsetStrategy": "0.6",
        },
    ),
    Candidate(
        9, BOOSTED, {"maxIter": 40, "maxDepth": 5, "maxBins": 128, "stepSize": 0.1}
    ),
)

# If the time budget allows, the search continues with hyperparameters sampled from these grids.
PARAM_GRIDS = {
    LINEAR: {
        "regParam": (0.0001, 0.001, 0.01, 0.1, 1.0),
        "elasticNetParam": (0.0, 0.25, 0.5, 0.75, 1.0),
    },
    FOREST: {
        "numTrees": (50, 100),
        "maxDepth": (8, 10, 12),
        "maxBins": (64, 128),
        "featureSubsetStrategy": ("0.4", "0.6", "0.8"),
        "minInstancesPerNode": (1, 5, 20),
    },
    BOOSTED: {
        "maxIter": (30, 60),
        "maxDepth": (3, 4, 5, 6),
        "maxBins": (64, 128),
        "stepSize": (0.05, 0.1, 0.2),
        "subsamplingRate": (0.6, 0.8, 1.0),
    },
}


def default_candidates(seed: int, samples_per_family: int = 20) -> list[Candidate]:
    """Return the fixed candidates, then random ones sampled without replacement and interleaved by family."""
    rng = random.Random(seed)
    samples = []
    for family, choices in PARAM_GRIDS.items():
        grid = [dict(zip(choices, values)) for values in product(*choices.values())]
        samples.append(
            [(family, params) for params in rng.sample(grid, samples_per_family)]
        )
    interleaved = chain.from_iterable(zip(*samples))
    return [
        *CANDIDATES,
        *(
            Candidate(number, *spec)
            for number, spec in enumerate(interleaved, len(CANDIDATES) + 1)
        ),
    ]


@dataclass(frozen=True)
class ProblemType:
    """A prediction task, with the estimator and model class for each family and the metrics used to rank them."""

    families: Mapping[str, tuple[type[Estimator], type[Model]]]
    metrics: Sequence[Metric]

    def metric(self, name: str | None = None) -> Metric:
        """Look up a metric by name, defaulting to the first."""
        names = [metric.name for metric in self.metrics]
        if name not in (None, *names):
            raise ValueError(
                f"this kind of label is measured by one of {names}, not {name!r}"
            )
        return self.metrics[names.index(name) if name else 0]

    def estimator(self, candidate: Candidate) -> Estimator:
        return self.families[candidate.family][0](**candidate.settings)

    def fit(
        self, candidate: Candidate, rows: DataFrame, seed: int, **execution_params
    ) -> Model:
        """Fit a candidate. ``execution_params`` are MLlib parameters that affect how training runs, not its result."""
        estimator = self.families[candidate.family][0](
            **{**execution_params, **candidate.settings}
        )
        model = (
            estimator.setSeed(seed) if estimator.hasParam("seed") else estimator
        ).fit(rows)
        if getattr(model, "hasSummary", False):
            # Clear the training summary so it is not sent to executors with the model. It references the session,
            # which Spark 4.1 cannot serialise once anything in the application has used an Observation.
            model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
        return model


REGRESSION = ProblemType(
    {
        LINEAR: (regression.LinearRegression, regression.LinearRegressionModel),
        FOREST: (
            regression.RandomForestRegressor,
            regression.RandomForestRegressionModel,
        ),
        BOOSTED: (regression.GBTRegressor, regression.GBTRegressionModel),
    },
    (RMSE, MAE, R2),
)

BINARY_CLASSIFICATION = ProblemType(
    {
        LINEAR: (
            classification.LogisticRegression,
            classification.LogisticRegressionModel,
        ),
        FOREST: (
            classification.RandomForestClassifier,
            classification.RandomForestClassificationModel,
        ),
        BOOSTED: (classification.GBTClassifier, classification.GBTClassificationModel),
    },
    (AUC, AUCPR, LOG_LOSS, ACCURACY),
)

# MLlib's GBTClassifier supports only binary classification.
MULTICLASS_CLASSIFICATION = ProblemType(
    {family: BINARY_CLASSIFICATION.families[family] for family in (LINEAR, FOREST)},
    (LOG_LOSS, ACCURACY),
)


def infer_problem_type(classes: Sequence[str] | None) -> ProblemType:
    """Infer the problem type from the label's classes. None indicates regression."""
    if classes is None:
        return REGRESSION
    if len(classes) < 2:
        raise ValueError("a classifier needs training rows of at least two classes")
    return BINARY_CLASSIFICATION if len(classes) == 2 else MULTICLASS_CLASSIFICATION
