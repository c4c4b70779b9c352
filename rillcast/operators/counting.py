"""Counts by key and event-time window, and reports derived from them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillcast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    as_timestamp,
    format_interval,
    to_micros,
    time_bucket,
)
from rillcast.operators.parsing import EVENT_TIME

# Allowed lateness for sensor events.
WATERMARK_DELAY = 10 * MINUTE

# Spark's watermark starts at the Unix epoch and would drop all earlier events. This shift moves year 1 past 1970.
_EVENT_TIME_SHIFT = 2000 * 366 * DAY


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows of a batch or stream per key, as ``total``. Duplicates and null keys are included."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS total"))


def with_event_time(
    df: DataFrame, time_col: str = EVENT_TIME, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Convert ``time_col`` to a timestamp and set a watermark on it.

    Late rows are dropped only by aggregations that group by this event time.
    """
    return df.withColumn(time_col, as_timestamp(df, time_col)).withWatermark(
        time_col, format_interval(delay)
    )


def closed_windows(
    df: DataFrame,
    time_col: str,
    duration: timedelta,
    delay: timedelta,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by key and tumbling UTC window. In append mode, a window is emitted once the watermark passes it."""
    shift = to_micros(duration) * (_EVENT_TIME_SHIFT // duration + 1)
    shifted_df = df.withColumn(
        time_col, F.timestamp_micros(F.unix_micros(as_timestamp(df, time_col)) + shift)
    )
    agg_df = (
        with_event_time(shifted_df, time_col, delay)
        .groupBy(F.window(time_col, format_interval(duration)), *keys)
        .agg(*aggregates)
    )
    bounds = (
        f"timestamp_micros(unix_micros(window.{edge}) - {shift}L) AS window_{edge}"
        for edge in ("start", "end")
    )
    return agg_df.selectExpr(*bounds, "* EXCEPT (window)")


def window_counts(
    df: DataFrame, duration: timedelta, keys: Sequence[str] = ("type",)
) -> DataFrame:
    """Count the timestamped events of a batch or stream by key and tumbling UTC window."""
    counts_df = count_by(
        df.withColumn("window", F.window(EVENT_TIME, format_interval(duration))),
        ["window", *keys],
    )
    return counts_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *keys, "total"
    )


def sliding_window_counts(
    panes_df: DataFrame, slide: timedelta, duration: timedelta
) -> DataFrame:
    """Roll up counts for tumbling panes of length ``slide`` into sliding windows, with each type's ``share``.

    Pre-aggregating into panes counts each event once, rather than once per overlapping window.
    """
    if duration % slide:
        raise ValueError("a window must be a whole number of steps")
    n_panes = duration // slide
    pane = time_bucket("window_start", slide)
    counts_df = (
        panes_df.select(
            F.explode(F.sequence(pane - (n_panes - 1), pane)).alias("window"),
            "type",
            "total",
        )
        .groupBy("window", "type")
        .agg(F.expr("sum(total) AS total"))
    )
    return counts_df.join(
        counts_df.groupBy("window").agg(F.expr("sum(total) AS all_types")), "window"
    ).select(
        bucket_start("window", slide).alias("window_start"),
        bucket_start(F.col("window") + n_panes, slide).alias("window_end"),
        "type",
        "total",
        F.expr("total / all_types AS share"),
    )


def top_per_group(counts_df: DataFrame, group: str, item: str, limit: int) -> DataFrame:
    """Rank the top ``limit`` items by ``total`` in each non-null group, with their ``share`` of the group total.

    Spark applies the limit before the shuffle, so a large group shuffles at most that many rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("total"), item))
    top_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= limit)
    group_totals_df = counts_df.groupBy(group).agg(F.expr("sum(total) AS whole"))
    return top_df.join(group_totals_df, group).select(
        group, "rank", item, "total", F.expr("total / whole AS share")
    )


def detect_rate_spikes(
    hourly_df: DataFrame, hours: int = 24, factor: int = 4, min_count: int = 10
) -> DataFrame:
    """Find hours where a type's event count is at least ``min_count`` and exceeds ``factor`` times its trailing mean.

    The mean covers the preceding ``hours`` clock hours, counting hours without events as 0.
    """
    lookback_window = (
        Window.partitionBy("type")
        .orderBy(time_bucket("window_start", HOUR))
        .rangeBetween(-hours, -1)
    )
    prior = F.coalesce(F.sum("total").over(lookback_window), F.lit(0))
    rates_df = hourly_df.select(
        "type",
        F.col("window_start").alias("hour_start"),
        "total",
        prior.alias("prior_total"),
    )
    return rates_df.filter(
        f"total >= {min_count} AND total * {hours} > prior_total * {factor}"
    )
