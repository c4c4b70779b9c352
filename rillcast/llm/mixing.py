"""Temperature-based source mixing, implemented by permuting blocks of documents under a token budget.

A source with fraction p of all tokens gets a weight proportional to ``p ** exponent``. Its token quota (weight times
budget) is filled by full epochs over the source followed by one partial epoch. Each epoch reads the source's blocks in
a new random order, and the last is cut off when the quota is reached. The cutoff is computed from token counts alone,
so each document's repeat count can be evaluated per row without shuffling the text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted
from rillcast.llm.expressions import text_or_empty, split_words
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.operators.ordered import aggregate_preceding
from rillcast.operators.planning import broadcast_if_small

_BISECTION_STEPS = 60
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the weights' entropy reaches ``target_entropy`` times that of uniform weights,
    provided no source is read more than ``max_passes`` times. ``token_budget`` defaults to the corpus token count.
    """

    target_entropy: float = 0.99
    max_passes: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 50_000
    seed: int = 0


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, mixture: MixtureConfig
) -> float:
    """Find the exponent by bisection for a corpus in which ``counts[i]`` sources have ``sizes[i]`` tokens each."""
    if budget > mixture.max_passes * (sizes @ counts):
        raise ValueError(
            f"a budget of {budget} tokens needs more than {mixture.max_passes} passes over the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < mixture.target_entropy * math.log(counts.sum()) - 1e-12

    def is_within_max_passes(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= mixture.max_passes

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_passes),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def compute_source_quotas(source_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add exponent, weight and quota columns. Expects one row per source, with a positive ``tokens`` count."""
    # Safe to collect: N tokens give fewer than sqrt(2 N) distinct sizes, regardless of the number of sources.
    histogram = np.array(
        sorted(source_sizes.groupBy("tokens").count().collect()) or [(1, 1)], np.float64
    )
    tokens, counts = histogram.T
    budget = float(
        tokens @ counts if mixture.token_budget is None else mixture.token_budget
    )
    exponent = (
        1.0
        if source_sizes.isEmpty()
        else choose_exponent(tokens, counts, budget, mixture)
    )
    weight = F.pow("tokens", exponent) / float(counts @ tokens**exponent)
    quota = F.round(weight * budget).cast("long")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


@frees_intermediates
def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Resample ``docs`` (doc_id, text, source), returning one row per sampled occurrence of a document.

    The input columns are nested in the ``doc`` struct. The other columns are n_tokens, the source's weight, epoch
    (zero-based), block and position. Sorting by position, which lies in [0, 1], gives the blocks in their permuted
    order with the sources evenly interleaved. ``tokens`` defaults to the word count. A source never exceeds its quota,
    and any shortfall is less than one document.

    A null source is treated as a regular source. Null text has zero tokens, and sources with no tokens are dropped.
    Rows with the same doc_id and text are included or excluded together. Empty input gives empty output.
    """
    tokens = (
        F.size(split_words(text_or_empty()))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    keyed_docs = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("doc"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").alias("name")).alias("source"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("draw"),
        tokens.cast("long").alias("n_tokens"),
    )
    doc_sizes = stored(keyed_docs.drop("doc"), "tokens")
    sizes = stored(
        doc_sizes.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0"),
        "sources",
    )
    plan = compute_source_quotas(sizes, mixture).selectExpr(
        "source",
        "weight",
        "quota / tokens AS passes",
        "quota div tokens AS whole_passes",
        "quota % tokens AS remainder",
        f"ceil(tokens / {mixture.block_tokens}) AS n_blocks",
    )
    plan = stored(
        plan.join(_find_epoch_cutoffs(doc_sizes, plan, mixture.seed), "source", "left"),
        "mixture",
    )

    sort_key = _block_sort_key(F.col("epoch"), mixture.seed)
    is_before_cutoff = F.struct(sort_key.alias("turn"), "draw") < F.col("stop")
    position = F.try_divide(F.col("epoch") + sort_key / 2.0**64 + 0.5, "passes")
    return (
        _assign_blocks(keyed_docs, plan)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("long"), "whole_passes"))
        )
        .filter((F.col("epoch") < F.col("whole_passes")) | is_before_cutoff)
        .select(
            "doc",
            "n_tokens",
            "weight",
            "epoch",
            "block",
            F.least(position, F.lit(1.0)).alias("position"),
        )
    )


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(plan), "source").withColumn(
        "block", F.pmod("draw", "n_blocks")
    )


def _block_sort_key(epoch: Column, seed: int) -> Column:
    """Return the pseudorandom key that orders a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch, "block")


def _find_epoch_cutoffs(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return ``stop``, the first (turn, draw) to exceed the remaining quota, for each source with a partial epoch."""
    assigned_docs = _assign_blocks(
        doc_sizes.filter("n_tokens > 0"), plan.filter("remainder > 0")
    )
    assigned_docs = assigned_docs.withColumn(
        "turn", _block_sort_key(F.col("whole_passes"), seed)
    )
    size = F.sum("n_tokens").alias("size")
    crosses_quota = "remainder >= 0 AND remainder < size"

    blocks = assigned_docs.groupBy("source", "remainder", "turn").agg(size)
    bucket = F.shiftright("turn", 64 - _RANGE_BITS)
    running_totals = aggregate_preceding(
        blocks, ["source"], ["turn"], bucket, {"before": (F.sum, F.col("size"))}
    )
    cutoff_blocks = running_totals.withColumn(
        "remainder", F.expr("remainder - nvl(before, 0)")
    ).filter(crosses_quota)
    cutoff_blocks = broadcast_if_small(
        stored(cutoff_blocks.select("source", "turn", "remainder"), "blocks")
    )

    # Window partitions stay small: one block remains per source, and it has no more documents than tokens.
    block_window = Window.partitionBy("source").orderBy("draw")
    return (
        assigned_docs.drop("remainder")
        .join(cutoff_blocks, ["source", "turn"])
        .groupBy("source", "remainder", "turn", "draw")
        .agg(size)
        .withColumn(
            "remainder",
            F.col("remainder") + F.col("size") - F.sum("size").over(block_window),
        )
        .filter(crosses_quota)
        .select("source", F.struct("turn", "draw").alias("stop"))
    )
