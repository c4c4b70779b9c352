"""Running aggregates and row numbers that stay parallel under key skew.

A plain window function sorts all rows for a key in one task. These operators split each key's rows into ordered
blocks, process the blocks in parallel, and propagate one summary row per block across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillcast.session import materialize, write_and_read_parquet, new_workspace_path

POSITION = "position"
_BLOCK_BITS = 15

# Maps each output column to an aggregate function (F.sum, F.min or F.max) and its input expression.
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    aggregates: Aggregates,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, or null where there are none.

    ``block`` must be non-decreasing in ``order_by``, such as a timestamp truncated to the hour.
    """
    direction = F.desc if descending else F.asc
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
    rows_df = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggregates.items()}}
    )

    def add_running_aggs(
        input_df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[Column]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    blocks_df = rows_df.groupBy(*keys, "_block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    prefix_df = add_running_aggs(blocks_df, keys, [direction("_block")]).withColumn(
        "_carried", F.lit(True)
    )
    # Seed each block with a row that aggregates all preceding blocks, which avoids a join.
    seeded_df = rows_df.unionByName(prefix_df, allowMissingColumns=True)
    ordering = [F.desc_nulls_last("_carried"), *map(direction, order_by)]
    return (
        add_running_aggs(seeded_df, [*keys, "_block"], ordering)
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_positions(
    df: DataFrame, order_by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Sort globally by ``order_by`` and return the ``keep`` columns with an increasing, non-consecutive ``position``.

    Range partition boundaries are sampled, so the result is materialized to stop recomputation changing the positions.
    """
    return materialize(
        df.orderBy(*order_by).select(
            *keep, F.monotonically_increasing_id().alias(POSITION)
        ),
        "sorted",
    )


def aggregate_preceding_by_position(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Apply :func:`aggregate_preceding` to the output of :func:`with_positions`. Blocks stay small despite skew."""
    return aggregate_preceding(
        df, keys, [POSITION], F.shiftright(POSITION, _BLOCK_BITS), aggregates
    )


def assign_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    folder: str | None = None,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers per key. If ``order_by`` is empty, keep the existing order without shuffling.

    Each key starts at its ``next`` value in ``previous_df``, or at 0. The result is backed by two tables in ``folder``:
    ``rows`` and the much smaller ``runs``, which :func:`read_next_row_numbers` reads to resume numbering.
    """
    rows_df = df
    if order_by:
        # Add a tiebreaker so duplicate rows can be spread across partitions. Sorting first makes it deterministic;
        # otherwise a task retry could send a row to a different partition and drop or duplicate it.
        rows_df = df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(
            "_tie", F.monotonically_increasing_id()
        )
        rows_df = rows_df.repartitionByRange(*keys, *order_by, "_tie")
    # A run is one key's rows within one Spark partition. They get consecutive ids, which are then offset.
    run = F.struct(F.struct(*keys).alias("key"), F.spark_partition_id().alias("task"))
    rows_df = rows_df.sortWithinPartitions(*keys, *order_by).withColumns(
        {"_run": run, "_id": F.monotonically_increasing_id()}
    )
    folder = folder or new_workspace_path(df.sparkSession, "numbering")
    rows_df = write_and_read_parquet(rows_df.drop("_tie"), f"{folder}/rows")

    runs_df = rows_df.groupBy("_run").agg(
        F.expr("count(*) AS size"), F.expr("max(_id) + 1 AS end_id")
    )
    if previous_df is not None:
        seed_run = F.struct(F.struct(*keys).alias("key"), F.lit(-1).alias("task"))
        runs_df = runs_df.union(previous_df.select(seed_run, "next", F.lit(None)))
    run_window = Window.partitionBy("_run.key").orderBy("_run.task")
    end_cols = {
        "next": F.sum("size").over(run_window),
        "is_last": F.lead("size").over(run_window).isNull(),
    }
    # Writing the runs gives Spark the size statistics it needs to decide whether to broadcast them.
    shifts_df = write_and_read_parquet(
        runs_df.withColumns(end_cols), f"{folder}/runs"
    ).selectExpr("_run", "next - end_id AS _shift")
    return rows_df.join(shifts_df, "_run", "left").select(
        *df.columns, F.expr("_id + _shift").alias(output_col)
    )


def read_next_row_numbers(
    spark: SparkSession, folder: str, key_schema: str
) -> DataFrame:
    """Read each key's ``next`` unused row number from the output of :func:`assign_row_numbers` in ``folder``."""
    reader = spark.read.schema(
        f"_run struct<key: struct<{key_schema}>>, next bigint, is_last boolean"
    )
    return (
        reader.parquet(f"{folder}/runs").filter("is_last").select("_run.key.*", "next")
    )
