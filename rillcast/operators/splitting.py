"""Deterministic train/holdout splits.

``randomSplit`` depends on how rows are partitioned and does not work on streams. These splits depend only on
the seed and the row values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName
from rillcast.functions.numbers import HASH_RANGE, seeded_hash
from rillcast.session import get_shuffle_partition_count

TRAIN = "train"
HOLDOUT = "holdout"

# Default train/holdout proportions and seed.
DEFAULT_SPLIT_WEIGHTS = (0.8, 0.2)
DEFAULT_SPLIT_SEED = 1

_DUPLICATES_PER_TASK = 100_000


def assign_split(
    key: ColumnOrName,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
) -> Column:
    """Assign a key to a split by its hash. ``weights`` are the relative train and holdout weights.

    A null key fails the job, since all such rows would be assigned to the same split.
    """
    if len(weights) != 2 or min(weights) < 0 or sum(weights) == 0:
        raise ValueError(f"expected a training and a holdout weight, got {weights}")
    key_hash = F.coalesce(
        seeded_hash(key, seed), F.raise_error("rows with a null key cannot be split")
    )
    return F.when(key_hash < weights[0] / sum(weights) * HASH_RANGE, TRAIN).otherwise(
        HOLDOUT
    )


def split_train_holdout(
    df: DataFrame,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Add a ``split`` column, either ``train`` or ``holdout``, to a batch or streaming DataFrame."""
    return df.withColumn("split", assign_split(key, weights, seed))


def with_content_key(df: DataFrame, key_column: str = "row_id") -> DataFrame:
    """Add a surrogate key to a batch DataFrame, independent of row order and partitioning.

    The key hashes the row's values and its index among its duplicates, so duplicates are split independently.
    To avoid skew, duplicates are first reduced to a count, and large groups are re-expanded across several tasks.
    """
    duplicate_counts_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    chunks_df = duplicate_counts_df.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {_DUPLICATES_PER_TASK}L))")
    )
    num_partitions = get_shuffle_partition_count(df.sparkSession)
    repartitioned_df = chunks_df.filter("_first = 1").union(
        chunks_df.filter("_first > 1").repartition(num_partitions, *chunks_df.columns)
    )
    expanded_df = repartitioned_df.withColumn(
        "_copy",
        F.expr(
            f"explode(sequence(_first, least(_copies, _first + {_DUPLICATES_PER_TASK - 1})))"
        ),
    )
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    null_flags = [F.isnull(column) for column in df.columns]
    return expanded_df.select(
        F.xxhash64("_copy", *df.columns, *null_flags).alias(key_column), *df.columns
    )
