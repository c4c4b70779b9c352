"""Event-time window aggregations and late-event metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.times import HOUR, MINUTE, as_timestamp
from rillcast.operators.counting import (
    detect_rate_spikes,
    sliding_window_counts,
    window_counts,
)
from rillcast.operators.gauges import time_weighted_series
from rillcast.operators.parsing import (
    ARRIVAL_ORDER,
    parse_events,
    parse_timestamped_events,
)
from rillcast.operators.timelines import compute_lateness_by_type
from rillcast.plans import sql
from rillcast.plans.live import stream_capture_to_live_table
from rillcast.session import materialize, new_workspace_path
from rillcast.sources.captures import load_table
from rillcast.streaming.jobs import Job, Trigger
from rillcast.streaming.live.counts import WindowCounts, append_closed_windows
from rillcast.streaming.replay import replay_in_order
from rillcast.streaming.rollups import append_enriched_daily_aggregates


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type in hourly event-time windows, including all late events."""
    return stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", WindowCounts, width=HOUR
    ).read()


HOURLY_TYPE_COUNTS_SQL = f"""
    SELECT date_trunc('hour', date_time) AS window_start, date_trunc('hour', date_time) + INTERVAL 1 HOUR AS window_end,
           type, count(*) AS total
    FROM {sql.TIMED_EVENTS} GROUP BY ALL
"""


def sliding_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type in one-hour windows that slide every ten minutes."""
    slide = 10 * MINUTE
    return sliding_window_counts(
        stream_capture_to_live_table(
            spark, data_dir, "sensor_topic", WindowCounts, width=slide
        ).read(),
        slide,
        HOUR,
    )


SLIDING_TYPE_COUNTS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, type, count(*) AS total,
           count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
    FROM (
        SELECT type, time_bucket(INTERVAL 10 MINUTE, date_time) - unnest(range(6)) * INTERVAL 10 MINUTE AS window_start
        FROM {sql.TIMED_EVENTS}
    )
    GROUP BY window_start, type
"""


def watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each ten-minute count once, when a ten-minute watermark closes its window."""
    path = new_workspace_path(spark, "closed-windows")

    def start_job(records: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return append_closed_windows(records, path, checkpoint, trigger)

    replay_in_order(
        load_table(spark, data_dir, "sensor_topic"),
        start_job,
        columns=["msg_value"],
        bytes_per_task=None,
    )
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, type string, total bigint"
    ).parquet(path)


def enriched_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed events with the customer's nation and append daily aggregates as each window closes."""
    path = new_workspace_path(spark, "closed-days")
    customers = load_table(spark, data_dir, "customer")
    nations = load_table(spark, data_dir, "nation")
    by_user = customers.join(nations, F.expr("c_nationkey = n_nationkey")).groupBy(
        F.col("c_custkey").alias("user_id")
    )
    rollup_kwargs = {
        "lookup": materialize(by_user.agg(F.min("n_name").alias("nation")), "nations"),
        "on": "user_id",
        "time": "ts",
        "keys": ["nation", "event_type"],
        "aggregates": [
            F.expr("count(*) AS total"),
            F.expr("avg(if(abs(value) < double('inf'), value, NULL)) AS mean_value"),
        ],
    }

    def start_job(events: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return append_enriched_daily_aggregates(
            events, path, checkpoint, trigger, **rollup_kwargs
        )

    events = load_table(spark, data_dir, "events").filter("ts IS NOT NULL")
    replay_df = events.withColumn("arrived", as_timestamp(events, "ts"))
    columns = ["ts", "user_id", "event_type", "value"]
    replay_in_order(
        replay_df, start_job, time="arrived", columns=columns, bytes_per_task=None
    )
    schema = (
        "day date, nation string, event_type string, total bigint, mean_value double"
    )
    return spark.read.schema(schema).parquet(path)


ENRICHED_EVENT_ROLLUP_SQL = """
    SELECT ts::date AS day, nation, event_type, count(*) AS total, avg(value) FILTER (isfinite(value)) AS mean_value
    FROM events LEFT JOIN (
        SELECT c_custkey AS user_id, min(n_name) AS nation
        FROM customer JOIN nation ON c_nationkey = n_nationkey GROUP BY 1
    ) USING (user_id)
    WHERE ts::date + INTERVAL 1 DAY <= (SELECT max(ts) FROM events) - INTERVAL 10 MINUTE
    GROUP BY ALL
"""


def gauge_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample gauge readings to hourly series, weighting each reading by how long it was in effect."""
    events = parse_timestamped_events(
        load_table(spark, data_dir, "sensor_topic"), "id", "type", "message"
    )
    return time_weighted_series(events, HOUR).withColumnRenamed(
        "window_start", "hour_start"
    )


GAUGE_TIME_SERIES_SQL = rf"""
    WITH readings AS (
        SELECT id, type, split_part(message, ' ', 2) AS unit, date_time,
               max(split_part(message, ' ', 1)::double) AS value
        FROM {sql.TIMED_EVENTS} WHERE regexp_full_match(message, '-?[0-9]{{1,9}}(\.[0-9]+)? [^\x00-\x20]+') GROUP BY ALL
    ), holds AS (
        SELECT *, least(lead(date_time) OVER (PARTITION BY id, type, unit ORDER BY date_time),
                        date_time + INTERVAL 1 HOUR) AS ends
        FROM readings
    ), pieces AS (
        SELECT *,
               epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(date_time, hour_start)) AS held
        FROM (SELECT *, unnest(range(date_trunc('hour', date_time), ends, INTERVAL 1 HOUR)) AS hour_start FROM holds)
    )
    SELECT id, type, unit, hour_start, count(*) FILTER (date_time >= hour_start) AS readings,
           sum(held) / 1e6 AS covered_seconds, sum(value * held) / sum(held) AS mean_value,
           min(value) AS min_value, max(value) AS max_value
    FROM pieces GROUP BY ALL
"""


def type_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which an event type's count exceeds four times its mean over the previous 24 hours."""
    return detect_rate_spikes(
        window_counts(
            parse_timestamped_events(
                load_table(spark, data_dir, "sensor_topic"), "type"
            ),
            HOUR,
        )
    )


TYPE_RATE_SPIKES_SQL = f"""
    WITH hours AS ({HOURLY_TYPE_COUNTS_SQL})
    SELECT this.type, this.window_start AS hour_start, this.total, coalesce(sum(past.total), 0)::bigint AS prior_total
    FROM hours this LEFT JOIN hours past
      ON past.type IS NOT DISTINCT FROM this.type
     AND past.window_start >= this.window_start - INTERVAL 24 HOUR AND past.window_start < this.window_start
    GROUP BY this.type, this.window_start, this.total
    HAVING this.total >= 10 AND 6 * this.total > prior_total
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type that would be late under a ten-minute, one-hour or one-day watermark."""
    return compute_lateness_by_type(
        parse_events(load_table(spark, data_dir, "sensor_topic"), keep=ARRIVAL_ORDER)
    )


LATE_EVENT_AUDIT_SQL = f"""
    SELECT type, count(*) AS events, count(*) - count(date_time) AS untimed,
           count(*) FILTER (late > 600e6) AS over_10_minutes, count(*) FILTER (late > 3600e6) AS over_1_hour,
           count(*) FILTER (late > 86400e6) AS over_1_day, max(late) // 1000000 AS max_late_seconds
    FROM (
        SELECT type, date_time, max(date_time) OVER earlier AS front,
               if(date_time IS NULL, NULL, greatest(epoch_us(front) - epoch_us(date_time), 0)) AS late
        FROM {sql.EVENTS}
        WINDOW earlier AS (ORDER BY epoch_us(msg_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY type
"""
