"""Model-based and permutation feature importance for trained models."""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillcast.modeling.candidates import LINEAR
from rillcast.modeling.frame import TrainingFrame
from rillcast.modeling.search import Search
from rillcast.modeling.store import TrainedModel
from rillcast.modeling.structure import linear_terms
from rillcast.operators.splitting import HOLDOUT
from rillcast.session import create_report_df

_ROWS_PER_PERMUTATION_GROUP = 5_000


def feature_importance(model: TrainedModel, frame: TrainingFrame) -> dict[str, float]:
    """Return feature importances that sum to 1, based on split gains or standardised coefficients."""
    features = frame.preparation.features
    if model.card.candidate.family == LINEAR:
        weights = np.abs(linear_terms(model)[1]).sum(axis=0) * frame.deviations()
    else:
        weights = model.fitted.featureImportances.toArray()
    feature_indices = [
        features.index(entry.feature) for entry in frame.preparation.inputs
    ]
    weights = np.bincount(feature_indices, weights, len(features))
    if not weights.any():
        weights = np.ones(len(features))
    return dict(zip(features, (weights / weights.sum()).tolist()))


def permute_holdout_features(frame: TrainingFrame) -> DataFrame:
    """Return the original holdout set plus one copy per feature, with that feature permuted and named in ``shuffled``.

    Rows are hashed into buckets of bounded size and ordered by hash. A circular shift gives each row the next
    row's value within its bucket, which permutes the column without a global sort.
    """
    features = frame.preparation.features
    n_buckets = max(1, math.ceil(frame.sizes[HOLDOUT] / _ROWS_PER_PERMUTATION_GROUP))
    row_hash = F.xxhash64(F.lit(f"shuffle {frame.seed}"), frame.key, *features)
    window = Window.partitionBy(F.pmod(row_hash, n_buckets)).orderBy(row_hash)
    values = F.struct(*features)
    variants = (
        frame.rows.filter(F.col("split") == HOLDOUT)
        .withColumn(
            "_neighbour",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("shuffled", F.explode(F.lit([None, *features])))
    )
    shuffled = F.col("shuffled")
    next_row = F.col("_neighbour")
    permuted_cols = {
        name: F.when(shuffled == name, next_row[name]).otherwise(F.col(name))
        for name in features
    }
    return frame.preparation.assemble(variants.withColumns(permuted_cols)).select(
        "shuffled", "label", "features"
    )


def describe_leader(search: Search) -> DataFrame:
    """Describe the best model, one row per feature, with the holdout metric when that feature is permuted."""
    frame = search.frame
    candidate = search.leader.card.candidate
    metric = search.metric.name
    predictions = search.leader.fitted.transform(permute_holdout_features(frame))
    scores = search.metric.measure_each(
        predictions, "shuffled", [None, *frame.preparation.features]
    )
    model_info = (
        candidate.model_id,
        candidate.family,
        json.dumps(candidate.settings),
        scores[None],
    )
    rows = [
        (feature, importance, scores[feature], frame.n_imputed[feature], *model_info)
        for feature, importance in feature_importance(search.leader, frame).items()
    ]
    schema = (
        f"feature string, importance double, shuffled_{metric} double, n_imputed bigint, "
        f"model_id string, family string, settings string, holdout_{metric} double"
    )
    return create_report_df(frame.spark, rows, schema)
