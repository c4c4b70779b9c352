"""Build training datasets with numeric features and labels from raw DataFrames."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from rillcast.functions.columns import quoted
from rillcast.functions.numbers import parse_number
from rillcast.modeling import memory
from rillcast.modeling.preparation import (
    BOOLEAN,
    CATEGORY,
    NUMBER,
    Preparation,
    parse_feature_sql,
)
from rillcast.operators.planning import evaluate_once
from rillcast.operators.splitting import (
    HOLDOUT,
    DEFAULT_SPLIT_SEED,
    TRAIN,
    DEFAULT_SPLIT_WEIGHTS,
    split_train_holdout,
)
from rillcast.session import (
    cached,
    materialize,
    reducer_per_core,
    get_shuffle_partition_count,
)

# Row roles. Training rows are used either for fitting or for validating candidate models.
FIT = "fit"
VALIDATION = "validation"
_ROWS_PER_VALIDATION_ROW = 5

# Maximum number of classes supported by MLlib classifiers.
_MAX_CLASSES = 100

# Only the most frequent training levels of a categorical feature are one-hot encoded; the rest are pooled.
MAX_LEVELS = 32

# A fit runs dozens of jobs, so tasks must be large enough to amortise scheduling overhead but still fit in memory.
_FEWEST_EXAMPLES_PER_TASK = 8_000
_MOST_EXAMPLES_PER_TASK = 2_000_000

_RESERVED_COLUMNS = {"split", "role", "label", "features", "n_imputed"}

# Impute a constant feature with its exact value, since rounding error in avg() could introduce variance.
_MEAN_SQL = "coalesce(if(min({0}) < max({0}), avg({0}), min({0})), 0D)"


@dataclass(frozen=True)
class TrainingFrame:
    """A labelled dataset and its training statistics.

    ``rows`` holds the key, ``split``, ``role``, ``label`` and imputed features. ``examples`` adds the ``features``
    vector used for fitting and evaluation.

    ``sizes`` holds the row count per role; all other statistics cover the training split only. ``classes`` lists
    the values of a categorical label, indexed from 0 by ``label``, and is None for a numeric label.
    ``fingerprint`` changes whenever the training data changes.
    """

    rows: DataFrame
    examples: DataFrame
    key: str
    seed: int
    classes: list[str] | None
    preparation: Preparation
    sizes: dict[str, int]
    n_imputed: dict[str, int]
    label_sum: float
    fingerprint: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_train(self) -> int:
        return self.sizes[FIT] + self.sizes[VALIDATION]

    @property
    def n_labelled(self) -> int:
        return sum(self.sizes.values())

    @property
    def label_mean(self) -> float:
        return self.label_sum / self.n_train

    def part(self, *roles: str) -> DataFrame:
        """Return the examples with any of the given roles, including their ``features`` vector."""
        if not self.sizes[FIT]:
            raise ValueError("there are no labelled rows to fit a model to")
        return self.examples.filter(F.col("role").isin(*roles))

    def gathered(self, role: str) -> DataFrame:
        """Coalesce a role's examples into a few partitions of bounded size, for operations that do not sample.

        Fewer tasks reduce overhead: each gets its own copy of the model and reruns on every iteration of a linear fit.
        """
        cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = max(
            1, math.ceil(self.sizes[role] / (cores * _MOST_EXAMPLES_PER_TASK))
        )
        return self.part(role).coalesce(cores * tasks_per_core)

    def room(self) -> float:
        """Estimate the executor storage memory left after caching the examples, in bytes per fit row."""
        cache_bytes = memory.estimate_cache_bytes(
            self.spark, self.n_labelled, len(self.preparation.features)
        )
        return (memory.storage_bytes(self.spark) - cache_bytes) / max(
            1, self.sizes[FIT]
        )

    def deviations(self) -> list[float]:
        """Compute each input's population standard deviation on the training split (exactly 0 if constant)."""
        stddev_exprs = [
            f"stddev_pop({encoded.sql(quoted(encoded.feature))})"
            for encoded in self.preparation.inputs
        ]
        return list(self.part(FIT, VALIDATION).selectExpr(*stddev_exprs).first())

    def level_counts(self) -> dict[str, int]:
        """Count distinct non-null training values per boolean or categorical feature, including rare levels."""
        means = self.preparation.means
        categories = self.preparation.levels
        # Booleans are already imputed, but their mean is strictly between 0 and 1 only if both values occur.
        counts = {
            name: 2 if 0 < means[name] < 1 else int(self.n_imputed[name] < self.n_train)
            for name in self.preparation.booleans
        }
        if categories:
            train_df = self.rows.filter(F.col("split") == TRAIN)
            distinct_counts = train_df.selectExpr(
                *(f"count(DISTINCT {quoted(name)})" for name in categories)
            ).first()
            counts |= dict(zip(categories, distinct_counts))
        return counts

    def holdout_rows(self) -> DataFrame:
        """Return the holdout rows with their ``features`` vector."""
        return self.preparation.assemble(self.rows.filter(F.col("split") == HOLDOUT))

    def without_validation_rows(self) -> "TrainingFrame":
        """Drop the validation rows and split an inner validation set from the fit rows.

        A model tuned on the new frame can then be evaluated on this frame's validation rows without tuning bias.
        """

        def resplit(df: DataFrame) -> DataFrame:
            return df.filter(F.col("role") != VALIDATION).withColumn(
                "role", _assign_role(self.key, self.seed + 1)
            )

        examples = resplit(self.examples)
        stats = (
            examples.groupBy("role")
            .agg(F.expr("count(*) AS rows"), F.expr("sum(label) AS label_sum"))
            .collect()
        )
        sizes = dict.fromkeys(self.sizes, 0) | {row.role: row.rows for row in stats}
        label_sum = math.fsum(row.label_sum for row in stats if row.role != HOLDOUT)
        overrides = {
            "sizes": sizes,
            "label_sum": label_sum,
            "fingerprint": f"{self.fingerprint}:inner",
        }
        return replace(self, rows=resplit(self.rows), examples=examples, **overrides)


def _assign_role(key: str, seed: int) -> Column:
    is_validation = (
        f"pmod(xxhash64({quoted(key)}, {seed}), {_ROWS_PER_VALIDATION_ROW}) = 0"
    )
    return F.expr(
        f"CASE WHEN split = '{HOLDOUT}' THEN split WHEN {is_validation} THEN '{VALIDATION}' ELSE '{FIT}' END"
    )


def infer_feature_kinds(
    df: DataFrame, features: Sequence[str], categories: Sequence[str] = ()
) -> dict[str, str]:
    """Infer each feature's kind: categorical if in ``categories``, boolean if typed as such, otherwise numeric."""
    booleans = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    return {
        name: (
            CATEGORY if name in categories else BOOLEAN if name in booleans else NUMBER
        )
        for name in features
    }


def prepare_labelled_rows(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str = "row_id",
    keep: Sequence[str] = (),
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    categorical: bool = False,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Assign ``split`` and ``role``, parse features by kind, and drop rows with a null ``label``.

    Boolean labels are always categorical. Categorical labels are cast to strings; others are parsed as numbers.
    """
    if label in features:
        raise ValueError(f"{label} cannot be both the label and a feature")
    if conflicts := _RESERVED_COLUMNS.intersection([key, *keep, *features]):
        raise ValueError(
            f"rename the columns {sorted(conflicts)}, whose names a training frame uses itself"
        )
    categorical = categorical or isinstance(df.schema[label].dataType, BooleanType)
    label_col = F.col(label).cast("string") if categorical else parse_number(label)
    kinds = infer_feature_kinds(df, features, categories).items()
    parsed = evaluate_once(
        label_col.alias("label"),
        *(F.expr(parse_feature_sql(name, kind)).alias(name) for name, kind in kinds),
    )
    split_df = split_train_holdout(df, weights, seed, key)
    return split_df.select(
        key, *keep, "split", _assign_role(key, seed).alias("role"), parsed
    ).filter("label IS NOT NULL")


def prepare_training_frame(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str = "row_id",
    seed: int = DEFAULT_SPLIT_SEED,
    categories: Sequence[str] = (),
    stored: bool = False,
    **options,
) -> TrainingFrame:
    """Build a training frame for predicting ``label`` from ``features``, treating ``categories`` as categorical.

    If ``stored`` is set, the parsed rows are materialised so the source is read and parsed only once.
    ``options`` are passed to :func:`prepare_labelled_rows`.
    """
    labelled_df = prepare_labelled_rows(
        df, label, features, key, seed=seed, categories=categories, **options
    )
    return _build_training_frame(
        materialize(labelled_df, "examples") if stored else labelled_df,
        infer_feature_kinds(df, features, categories),
        key,
        seed,
    )


@contextmanager
def cached_training_frame(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str = "row_id",
    seed: int = DEFAULT_SPLIT_SEED,
    **options,
) -> Iterator[TrainingFrame]:
    """Yield a frame from :func:`prepare_training_frame` with its examples cached for repeated fits.

    Examples are partitioned and sorted by content. MLlib's sampling depends on that layout, so fits are reproducible
    regardless of input partitioning or recomputation after executor loss. Per-level tree histograms do not grow with
    the row count, so within this context they are merged by one reduce task per core.
    """
    frame = prepare_training_frame(
        df, label, features, key, seed, stored=True, **options
    )
    partition_cols = [key, "label", *features]
    partitioned_df = frame.examples.repartition(
        _fitting_tasks(frame), *partition_cols
    ).sortWithinPartitions(*partition_cols)
    cache_bytes = memory.estimate_cache_bytes(
        frame.spark, frame.n_labelled, len(features)
    )
    storage_level = (
        StorageLevel.MEMORY_AND_DISK_DESER if cache_bytes else StorageLevel.DISK_ONLY
    )
    with cached(partitioned_df, storage_level), reducer_per_core(frame.spark):
        yield replace(frame, examples=partitioned_df)


def _fitting_tasks(frame: TrainingFrame) -> int:
    min_tasks, max_tasks = (
        math.ceil(frame.n_train / size)
        for size in (_MOST_EXAMPLES_PER_TASK, _FEWEST_EXAMPLES_PER_TASK)
    )
    return max(1, min_tasks, min(max_tasks, get_shuffle_partition_count(frame.spark)))


def _build_training_frame(
    df: DataFrame, kinds: dict[str, str], key: str, seed: int
) -> TrainingFrame:
    classes = None
    if isinstance(df.schema["label"].dataType, StringType):
        classes = _collect_classes(df)
        df = _index_labels(df, classes)
    imputed_features = [name for name, kind in kinds.items() if kind != CATEGORY]
    train_stats, holdout_stats = _compute_split_statistics(
        df, list(kinds), imputed_features
    )
    preparation = Preparation(
        means=dict(zip(imputed_features, train_stats.means)),
        levels={
            name: _levels(df, name) for name in kinds if name not in imputed_features
        },
        booleans=[name for name in imputed_features if kinds[name] == BOOLEAN],
    )
    return TrainingFrame(
        rows=preparation.fill(df),
        examples=preparation.assemble(preparation.fill(df)),
        key=key,
        seed=seed,
        classes=classes,
        preparation=preparation,
        sizes={
            FIT: train_stats.fit_rows,
            VALIDATION: train_stats.rows - train_stats.fit_rows,
            HOLDOUT: holdout_stats.rows,
        },
        n_imputed=dict(zip(kinds, train_stats.gaps)),
        label_sum=train_stats.label_sum,
        fingerprint=f"{seed}:{train_stats.checksum}",
    )


def _compute_split_statistics(
    df: DataFrame, features: Sequence[str], imputed_features: Sequence[str]
) -> tuple[Row, Row]:
    """Return summary statistics for the training and holdout splits."""
    columns = [quoted(name) for name in features]
    stats_df = df.groupBy("split").agg(
        F.expr("count(*) AS rows"),
        F.expr(f"count_if(role = '{FIT}') AS fit_rows"),
        F.expr("sum(label) AS label_sum"),
        F.expr(
            f"sum(cast(xxhash64(role, label, {', '.join(columns)}) AS decimal(28))) AS checksum"
        ),
        F.expr(
            f"array({', '.join(_MEAN_SQL.format(quoted(name)) for name in imputed_features)}) AS means"
        ),
        F.expr(
            f"array({', '.join(f'count_if({name} IS NULL)' for name in columns)}) AS gaps"
        ),
    )
    stats_by_split = {row.split: row for row in stats_df.collect()}
    empty_stats = Row(
        rows=0,
        fit_rows=0,
        label_sum=0.0,
        checksum=0,
        means=[0.0] * len(imputed_features),
        gaps=[0] * len(columns),
    )
    return stats_by_split.get(TRAIN, empty_stats), stats_by_split.get(
        HOLDOUT, empty_stats
    )


def _levels(df: DataFrame, feature: str) -> list[str]:
    counts_df = (
        df.filter(F.col("split") == TRAIN)
        .select(F.col(feature).alias("level"))
        .dropna()
        .groupBy("level")
        .count()
    )
    return [
        row.level
        for row in counts_df.orderBy(F.desc("count"), "level").take(MAX_LEVELS)
    ]


def _collect_classes(df: DataFrame) -> list[str]:
    labels_df = df.filter(F.col("split") == TRAIN).select("label").distinct()
    classes = [
        row.label
        for row in labels_df.orderBy("label").limit(_MAX_CLASSES + 1).collect()
    ]
    if len(classes) > _MAX_CLASSES:
        raise ValueError(f"a categorical label can have at most {_MAX_CLASSES} values")
    return classes


def _index_labels(df: DataFrame, classes: list[str]) -> DataFrame:
    """Replace each label with its class index. Labels not seen in training map to ``len(classes)``."""
    label_index = (
        F.array_position(F.lit(classes).cast("array<string>"), F.col("label")) - 1
    ).cast("double")
    metadata = {"ml_attr": {"type": "nominal", "vals": classes}}
    return df.withColumn("label", F.pmod(label_index, len(classes) + 1)).withMetadata(
        "label", metadata
    )
