"""Data profiling and drift metrics for string columns that hold numeric values."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import quoted
from rillcast.functions.numbers import parse_number, parse_numbers
from rillcast.operators.ordered import aggregate_preceding_by_position, with_positions
from rillcast.operators.planning import evaluate_once
from rillcast.operators.quantiles import approximate_quantiles
from rillcast.session import create_report_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_PROFILE_SQL_TEMPLATE = """struct(
    count_if(text.{0} IS NULL) AS nulls,
    count(text.{0}) - count(number.{0}) AS unreadable,
    count(number.{0}) AS numbers,
    min(number.{0}) AS min_value,
    max(number.{0}) AS max_value,
    avg(number.{0}) AS mean_value,
    stddev_samp(number.{0}) AS stddev_value
)"""


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, unparseable and numeric counts and its summary statistics in a single pass."""
    parsed_df = df.select(
        F.struct(*columns).alias("text"),
        evaluate_once(F.struct(*parse_numbers(columns)).alias("number")),
    )
    profiles = F.array(
        *(F.expr(_PROFILE_SQL_TEMPLATE.format(quoted(name))) for name in columns)
    )
    profile_map_df = parsed_df.agg(
        F.map_from_arrays(F.lit(list(columns)), profiles).alias("by_name")
    )
    return profile_map_df.select(
        F.explode("by_name").alias("column_name", "profile")
    ).select("column_name", "profile.*")


def estimate_column_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles for each column that has at least one numeric value."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "text")
    numeric_df = unpivoted_df.select(
        "column_name", evaluate_once(parse_number("text").alias("value"))
    ).dropna()
    quantiles_df = approximate_quantiles(
        numeric_df, ["column_name"], [percentile / 100 for percentile in percentiles]
    )
    exploded_df = quantiles_df.selectExpr(
        "column_name", "size AS numbers", "posexplode(quantiles) AS (place, estimate)"
    )
    return exploded_df.select(
        "column_name",
        F.get(F.lit(list(percentiles)), "place").alias("percent"),
        "numbers",
        "estimate",
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are numeric.

    The correlation is null if either column is constant.
    """
    pairs = list(combinations(sorted(columns), 2))
    pair_structs = (
        f"({pair_index} AS pair, {quoted(a)} AS x, {quoted(b)} AS y)"
        for pair_index, (a, b) in enumerate(pairs)
    )
    correlation_sql = (
        "greatest(-1D, least(1D, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))))"
    )
    correlations_df = (
        df.select(evaluate_once(*parse_numbers(columns)))
        .selectExpr(f"inline(array({', '.join(pair_structs)}))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*"),
            F.expr(
                f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {correlation_sql} END"
            ),
        )
    )
    stats_by_pair = {
        pair_index: stats for pair_index, *stats in correlations_df.collect()
    }
    rows = [
        (*pair, *stats_by_pair.get(pair_index, (0, None)))
        for pair_index, pair in enumerate(pairs)
    ]
    return create_report_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def compute_feature_drift(
    history_df: DataFrame,
    incoming_df: DataFrame,
    features: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index, ``psi``, between historical and incoming rows.

    Bin edges are the exact quantiles of the historical data, with an extra bin for missing values. Add-one
    smoothing prevents empty bins. Each input is scanned once and aggregated to counts per distinct value.
    """
    combined_df = history_df.select(*features, F.lit(True).alias("is_history")).union(
        incoming_df.select(*features, F.lit(False))
    )
    unpivoted_df = combined_df.unpivot(
        "is_history", list(features), "column_name", "text"
    )
    value_counts_df = unpivoted_df.groupBy(
        "column_name", parse_number("text").alias("value")
    ).agg(
        F.expr("count_if(is_history) AS history"),
        F.expr("count_if(NOT is_history) AS incoming"),
    )
    value_counts_df = with_positions(
        value_counts_df, ["column_name", "value"], keep=value_counts_df.columns
    )

    non_null_history_count = F.expr("if(value IS NULL, 0, history)")
    ranked_df = aggregate_preceding_by_position(
        value_counts_df, ["column_name"], {"below": (F.sum, non_null_history_count)}
    )
    feature_totals_df = F.broadcast(
        value_counts_df.groupBy("column_name").agg(
            F.sum(non_null_history_count).alias("n")
        )
    )
    # Bin edge k is at rank ceil(k * n / num_bins), so it is less than a value iff k * n <= num_bins * below.
    bin_index_sql = (
        f"least(coalesce(below, 0) * {num_bins} div greatest(n, 1), {num_bins - 1})"
    )
    histogram_df = (
        ranked_df.join(feature_totals_df, "column_name")
        .groupBy(
            "column_name", F.expr(f"if(value IS NULL, {num_bins}, {bin_index_sql})")
        )
        .sum("history", "incoming")
    )

    histograms = {
        feature: np.zeros((num_bins + 1, 2), dtype=np.int64) for feature in features
    }
    for feature, bin_index, *bin_counts in histogram_df.collect():
        histograms[feature][bin_index] = bin_counts
    rows = [
        (feature, _compute_psi(histogram), *histogram[num_bins].tolist())
        for feature, histogram in histograms.items()
    ]
    schema = (
        "feature string, psi double, history_missing bigint, incoming_missing bigint"
    )
    return create_report_df(history_df.sparkSession, rows, schema)


def _compute_psi(histogram: np.ndarray) -> float | None:
    if not histogram[:-1, 0].any():
        return None
    expected, actual = ((histogram + 1) / (histogram + 1).sum(axis=0)).T
    return float(((actual - expected) * np.log(actual / expected)).sum())
