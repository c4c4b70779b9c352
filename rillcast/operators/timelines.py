"""Time-series analysis of sensor events: sessions, inactivity gaps, alarms, confirmations and lateness.

The data can be heavily skewed toward a single hub, so no operator sorts all of a sensor's events in one task. Each
partitions the timeline into blocks and passes at most one row per key and block to the cross-block step.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillcast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket,
)
from rillcast.operators.ordered import (
    aggregate_preceding_by_position,
    aggregate_preceding,
    with_positions,
)
from rillcast.operators.parsing import RECORD_ID_COLUMNS
from rillcast.operators.quantiles import approximate_quantiles

LATENESS_THRESHOLDS = {
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
    "over_1_day": DAY,
}
DELAY_PERCENTILES = (50, 95, 99)

_BUCKETS_PER_BLOCK = 144


def aggregate_activity_buckets(
    events_df: DataFrame, bucket_width: timedelta, *keys: str
) -> DataFrame:
    """Aggregate timestamped events to their ``first`` and ``last`` time and count, per key and time bucket.

    A gap longer than ``bucket_width`` cannot fit inside a bucket, so the aggregates suffice to detect such gaps.
    """
    grouped = events_df.groupBy(
        *keys, time_bucket("date_time", bucket_width).alias("cell")
    )
    return grouped.agg(
        *map(
            F.expr,
            ["min(date_time) AS first", "max(date_time) AS last", "count(*) AS events"],
        )
    )


def merge_activity_buckets(buckets_df: DataFrame, *keys: str) -> DataFrame:
    """Merge the :func:`aggregate_activity_buckets` results of several batches."""
    agg_exprs = ["min(first) AS first", "max(last) AS last", "sum(events) AS events"]
    return buckets_df.groupBy(*keys, "cell").agg(*map(F.expr, agg_exprs))


def sessions(buckets_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize activity buckets, ending a session after more than ``gap`` of inactivity.

    The buckets must have width ``gap`` and be keyed by id and type.
    """
    partial_sessions_df = _sessionize_within_blocks(buckets_df, gap)
    return (
        partial_sessions_df.join(
            _find_cross_block_sessions(partial_sessions_df, gap),
            ["id", "start"],
            "left",
        )
        .groupBy("id", F.coalesce("inherited", "start").alias("session_start"))
        .agg(
            *map(
                F.expr,
                [
                    "max(last) AS session_end",
                    "sum(events) AS events",
                    "count(DISTINCT type) AS types",
                ],
            )
        )
    )


def _sessionize_within_blocks(buckets_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each block independently. A session is identified by its ``start`` and has one row per type."""
    block_window = Window.partitionBy("id", "block").orderBy("first", "last")
    previous_event_time = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        micros_between(previous_event_time, "first") <= to_micros(gap), None
    ).otherwise(F.col("first"))
    return (
        buckets_df.withColumn("block", F.floor(F.col("cell") / _BUCKETS_PER_BLOCK))
        .withColumn("opening", new_session_start)
        .withColumn("start", F.max("opening").over(block_window))
        .groupBy("id", "block", "start", "type")
        .agg(F.expr("max(last) AS last"), F.expr("sum(events) AS events"))
    )


def _find_cross_block_sessions(
    partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Find sessions that continue from an earlier block, returning their original start time as ``inherited``."""
    blocks_df = partial_sessions_df.groupBy("id", "block").agg(
        F.expr("min(start) AS start"),
        F.expr("max(start) AS last_start"),
        F.expr("max(last) AS last"),
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_new_session_start = F.expr(
        "if(continues AND last_start = start, NULL, last_start)"
    )
    return (
        blocks_df.withColumn(
            "continues",
            micros_between(F.max("last").over(preceding_window), "start")
            <= to_micros(gap),
        )
        .withColumn("inherited", F.max(last_new_session_start).over(preceding_window))
        .filter("continues")
        .select("id", "start", "inherited")
    )


def silences(buckets_df: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find inactivity gaps longer than ``gap_threshold``, including those still open at the latest event time.

    The buckets must have width ``gap_threshold`` and be keyed by id.
    """
    max_event_time = buckets_df.agg(F.max("last")).scalar()
    next_event_time = F.lead("first").over(Window.partitionBy("id").orderBy("cell"))
    return (
        buckets_df.select(
            "id",
            F.col("last").alias("last_heard"),
            next_event_time.alias("heard_again"),
        )
        .withColumn(
            "pause",
            micros_between("last_heard", F.coalesce("heard_again", max_event_time)),
        )
        .filter(F.col("pause") > to_micros(gap_threshold))
        .selectExpr(
            "id", "last_heard", "heard_again", "pause div 1000000 AS silent_seconds"
        )
    )


def build_alarm_episodes(signals_df: DataFrame) -> DataFrame:
    """Build alarm episodes from distinct signals with ``id``, ``type``, ``date_time`` and ``raised`` columns.

    Each raise signal belongs to the episode closed by the first clear signal at or after its timestamp. Grouping
    by that clear signal avoids running a state machine over each sensor's history.
    """
    with_cleared_at_df = aggregate_preceding(
        signals_df.withColumn("clears", ~F.col("raised")),
        ["id", "type"],
        ["date_time", "clears"],
        time_bucket("date_time", HOUR),
        {"cleared_at": (F.min, F.expr("if(clears, date_time, NULL)"))},
        descending=True,
    )
    return (
        with_cleared_at_df.filter("raised")
        .groupBy("id", "type", "cleared_at")
        .agg(F.expr("min(date_time) AS raised_at"), F.expr("count(*) AS raises"))
        .select("id", "type", "raised_at", "cleared_at", "raises")
    )


def count_following_events(events_df: DataFrame, lookahead: timedelta) -> DataFrame:
    """For each distinct event flagged ``leads``, count the non-leading events with its id within ``lookahead``.

    Returns ``id``, ``date_time``, ``followers`` and ``first_follower``. To avoid a range join, each count is
    computed as the difference between running counts at the two inclusive bounds of the interval.
    """
    lookahead_micros = to_micros(lookahead)
    block_micros = to_micros(max(lookahead, HOUR))
    timestamped_df = events_df.withColumn("time", F.unix_micros("date_time"))
    timestamped_df = timestamped_df.selectExpr(
        "id", "leads", "time", f"time - pmod(time, {block_micros}) AS block"
    )
    # Emit two rows per leading event: side 1 at the interval start and side -1 at its end.
    interval_bounds_df = (
        timestamped_df.filter("leads")
        .withColumn("side", F.expr("explode(array(1, -1))"))
        .withColumn("at", F.expr(f"if(side = 1, time, time + {lookahead_micros})"))
    )
    # Following events have side 0. Those near the start of a block are also replicated to the previous block.
    following_df = (
        timestamped_df.filter("NOT leads")
        .withColumn("block", F.expr(f"explode(array(block, block - {block_micros}))"))
        .filter(f"time - block < {block_micros + lookahead_micros}")
        .withColumns({"side": F.lit(0), "at": F.col("time")})
    )

    descending_window = (
        Window.partitionBy("id", "block")
        .orderBy(F.desc("at"), "side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts_df = interval_bounds_df.unionByName(following_df).withColumns(
        {
            "later": F.expr("count_if(side = 0)").over(descending_window),
            "next": F.expr("min(if(side = 0, at, NULL))").over(descending_window),
        }
    )
    return (
        running_counts_df.filter("side != 0")
        .groupBy("id", "block", "time")
        .agg(F.expr("sum(side * later) AS followers"), F.expr("min(next) AS next"))
        .selectExpr(
            "id",
            "timestamp_micros(time) AS date_time",
            "followers",
            "timestamp_micros(if(followers > 0, next, NULL)) AS first_follower",
        )
    )


def compute_lateness_by_type(events_df: DataFrame) -> DataFrame:
    """Measure per type how far events lag the maximum event time seen so far, in ``msg_time`` order.

    Events with the same arrival time are ordered by event time, so none makes another late and one running maximum
    suffices. Record IDs break remaining ties, so even a burst of duplicates can be spread across partitions.
    """
    ordered_df = with_positions(
        events_df,
        ["msg_time", "date_time", *RECORD_ID_COLUMNS],
        keep=["type", "date_time"],
    )
    running_max_df = aggregate_preceding_by_position(
        ordered_df, [], {"front": (F.max, F.col("date_time"))}
    )
    lateness = F.when(
        F.isnotnull("date_time"),
        F.greatest(micros_between("date_time", "front"), F.lit(0)),
    )
    return (
        running_max_df.withColumn("lateness", lateness)
        .groupBy("type")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(date_time IS NULL) AS untimed"),
            *(
                F.expr(f"count_if(lateness > {to_micros(threshold)}) AS {name}")
                for name, threshold in LATENESS_THRESHOLDS.items()
            ),
            F.expr("max(lateness) div 1000000 AS max_late_seconds"),
        )
    )


def estimate_delay_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate the median and tail latency from event time to arrival time per type, in seconds."""
    delays_df = events_df.withColumn(
        "value", micros_between("date_time", "msg_time") / 1e6
    )
    percentile_exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(DELAY_PERCENTILES)
    ]
    quantiles_df = approximate_quantiles(
        delays_df, ["type"], [percentile / 100 for percentile in DELAY_PERCENTILES]
    )
    return quantiles_df.selectExpr(
        "type", "size AS events", *percentile_exprs, "maximum AS max_delay"
    )
