"""Daily aggregates of a typed stream enriched from a lookup table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from rillcast.functions.times import DAY, to_utc_date
from rillcast.operators.counting import WATERMARK_DELAY, closed_windows
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import append_events


def append_enriched_daily_aggregates(
    events: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    lookup: DataFrame,
    on: str,
    time: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Append each UTC ``day``'s aggregates once the watermark on ``time`` passes its end, then evict its state.

    Events are left-joined to ``lookup``, which must be unique on the join key ``on``. Unmatched events get nulls.
    """
    windowed_df = closed_windows(
        events.join(lookup, on, "left"), time, DAY, watermark_delay, keys, *aggregates
    )
    daily_df = windowed_df.select(to_utc_date("window_start").alias("day"), "*").drop(
        "window_start", "window_end"
    )
    return append_events(daily_df, path, checkpoint, trigger)
