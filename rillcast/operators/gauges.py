"""Resampling of irregular gauge readings into regular time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillcast.functions.times import HOUR, to_micros

_READING_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]+)? [^\x00-\x20]+\z"
_SERIES_KEYS = ("id", "type", "unit")


def time_weighted_series(events_df: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Compute time-weighted statistics of "value unit" messages by id, type, unit and tumbling UTC window.

    Readings with the same timestamp are deduplicated to the maximum value. Each reading is forward-filled until the
    next one in its series, for at most ``duration``. It can therefore extend only into the following window, so each
    sort covers at most two windows of a series.
    """
    span = f"{to_micros(duration)}L"
    readings_df = (
        events_df.filter(F.col("message").rlike(_READING_PATTERN))
        .withColumns(
            {
                "unit": F.substring_index("message", " ", -1),
                "at": F.unix_micros("date_time"),
            }
        )
        .groupBy(*_SERIES_KEYS, "at")
        .agg(F.expr("max(double(substring_index(message, ' ', 1))) AS value"))
    )
    intervals_df = (
        readings_df.withColumn(
            "start",
            F.expr(
                f"explode(array(at - pmod(at, {span}), at - pmod(at, {span}) + {span}))"
            ),
        )
        .withColumn(
            "next",
            F.lead("at").over(Window.partitionBy(*_SERIES_KEYS, "start").orderBy("at")),
        )
        .withColumn(
            "held",
            F.expr(f"least(next, at + {span}, start + {span}) - greatest(at, start)"),
        )
        .filter("held > 0")
    )
    stats_df = intervals_df.groupBy(*_SERIES_KEYS, "start").agg(
        F.expr("count_if(at >= start) AS readings"),
        F.expr("sum(held) / 1e6 AS covered_seconds"),
        F.expr("sum(value * held) / sum(held) AS mean_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return stats_df.withColumn("start", F.timestamp_micros("start")).withColumnRenamed(
        "start", "window_start"
    )
