"""Estimate required and available executor memory for tree training. These estimates do not affect model results."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import SparkSession

# For shallower trees, traversing from the root costs no more than looking up a cached node ID.
_LEAST_DEPTH_TO_REMEMBER = 8


def storage_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across executors, in bytes."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # The list includes the driver, which has no identifier and may be the largest entry.
    return sum(sizes[:-1] or sizes)


def estimate_forest_row_bytes(n_inputs: int, trees: int, cache_node_ids: bool) -> int:
    """Estimate MLlib's bytes per row: binned features, per-tree weights and, if cached, node IDs for three levels."""
    tree_array_bytes = 24 + 4 * trees
    return 88 + 4 * n_inputs + tree_array_bytes * (4 if cache_node_ids else 1)


def estimate_booster_row_bytes(n_inputs: int) -> int:
    """Estimate MLlib's bytes per row: binned features, the residual and predictions from three boosting iterations."""
    return 272 + 4 * n_inputs


def should_cache_node_ids(
    n_inputs: int, trees: int, depth: int, row_budget_bytes: float
) -> bool:
    """Return whether a forest is deep enough to benefit from node ID caching and still fits in ``row_budget_bytes``.

    Without the cache, each row traverses every tree from the root at every level, at a cost quadratic in the depth.
    """
    return (
        depth >= _LEAST_DEPTH_TO_REMEMBER
        and estimate_forest_row_bytes(n_inputs, trees, True) <= row_budget_bytes
    )


def max_concurrent_fits(row_bytes: Iterable[int], row_budget_bytes: float) -> int:
    """Return how many fits can run concurrently within ``row_budget_bytes`` in the worst case (at least one)."""
    return max(
        1,
        sum(
            total <= row_budget_bytes
            for total in accumulate(sorted(row_bytes, reverse=True))
        ),
    )


def estimate_cache_bytes(spark: SparkSession, rows: int, features: int) -> int:
    """Estimate the in-memory size of the cached examples, or return 0 if they should be cached on disk.

    A fit scans the examples three times, but scans its internal copy at every level of every tree. Examples needing
    over a third of storage memory therefore go to disk, leaving the memory for training.
    """
    size = rows * (96 + 16 * features)
    return size if 3 * size <= storage_bytes(spark) else 0
