"""Plans that publish running counts of sensor events, including restart and failure recovery scenarios."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.text import format_message
from rillcast.functions.times import DAY, time_bucket, to_utc_date
from rillcast.operators.counting import count_by, top_per_group, with_event_time
from rillcast.operators.parsing import parse_events, format_sensor_line
from rillcast.plans import sql
from rillcast.session import new_workspace_path
from rillcast.sources.captures import open_captured_topic, load_table, stream_capture
from rillcast.sources.files import read_lines
from rillcast.sources.topics import EARLIEST, open_topic, publish_keyed, read_topic
from rillcast.storage.tables import Table
from rillcast.streaming import counts
from rillcast.streaming.drills import FailOnceTopic
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger, supervise
from rillcast.streaming.live.counts import SensorCounts
from rillcast.streaming.replay import (
    FileReplay,
    TableReplay,
    assign_arrivals_by_cutoffs,
    assign_arrivals_by_equal_intervals,
    replay_in_order,
)
from rillcast.streaming.sinks import append_events, write_console
from rillcast.streaming.snapshots import (
    TYPE_COUNTS_SCHEMA,
    read_latest_snapshot,
    read_snapshots,
)

# The counting job is stopped after consuming all records before this cutoff.
STOPPED_AT = datetime(2025, 3, 1, tzinfo=UTC)

_MESSAGE_SQL = "coalesce(type, 'null') || ':' || total"


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensor topic's records per type in batch mode."""
    return count_by(parse_events(load_table(spark, data_dir, "sensor_topic")), ["type"])


TYPE_COUNTS_SQL = f"SELECT type, count(*) AS total FROM {sql.EVENTS} GROUP BY type"


def sensor_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job on the sensor topic and return the latest published snapshot."""
    workspace = new_workspace_path(spark, "sensor-counts")
    source_topic = open_captured_topic(spark, data_dir, "sensor_topic")
    totals_topic = open_topic(spark, f"{workspace}/totals")

    def write_detail(events_df: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return write_console(
            events_df,
            "append",
            checkpoint,
            trigger,
            Table(spark, f"{workspace}/transcript"),
        )

    counts.count_sensor_types(
        source_topic,
        totals_topic,
        f"{workspace}/checkpoint",
        AVAILABLE_NOW,
        EARLIEST,
        write_detail,
    ).wait()
    return read_latest_snapshot(totals_topic).drop("key")


SENSOR_COUNT_JOB_SQL = f"SELECT *, {_MESSAGE_SQL} AS value FROM ({TYPE_COUNTS_SQL})"


def sensor_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the counting job midway, resume it, rerun it with no new data, and compare totals before and after."""
    workspace = new_workspace_path(spark, "count-restart")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    records_df = load_table(spark, data_dir, "sensor_topic")
    with TableReplay(
        records_df, assign_arrivals_by_cutoffs("msg_time", STOPPED_AT), ["msg_value"]
    ) as replay:
        events_df = parse_events(read_topic(replay.topic(), EARLIEST))
        start_job = partial(
            counts.resume_counts,
            events_df,
            ["type"],
            totals_topic,
            f"{workspace}/checkpoint",
        )
        replay.run(start_job, [0])
        before_df = read_latest_snapshot(totals_topic).selectExpr(
            "type", "total AS total_before", "0L AS total"
        )
        replay.run(start_job, [1])
        start_job(AVAILABLE_NOW).wait()
    after_df = read_latest_snapshot(totals_topic).selectExpr(
        "type", "0L AS total_before", "total"
    )
    agg_exprs = ["sum(total_before) AS total_before", "sum(total) AS total"]
    return before_df.unionByName(after_df).groupBy("type").agg(*map(F.expr, agg_exprs))


SENSOR_COUNT_RESTART_SQL = f"""
    SELECT type, count(*) FILTER (msg_time < TIMESTAMP '{STOPPED_AT.date()}') AS total_before, count(*) AS total
    FROM {sql.EVENTS} GROUP BY type
"""


def resumed_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type directly from incoming sensor files, restarting the job between two file batches."""
    workspace = new_workspace_path(spark, "file-counts")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    lines_df = load_table(spark, data_dir, "sensor_files")
    with FileReplay(
        lines_df, assign_arrivals_by_equal_intervals(lines_df, "landed_at", 2)
    ) as replay:
        events_df = parse_events(read_lines(spark, replay.path), source="value")
        for arrival in (0, 1):
            replay.deliver(arrival)
            counts.resume_counts(
                events_df, ["type"], totals_topic, f"{workspace}/checkpoint"
            ).wait()
    return read_latest_snapshot(totals_topic).select("type", "total")


RESUMED_FILE_COUNTS_SQL = (
    f"SELECT type, count(*) AS total FROM {sql.FILE_EVENTS} GROUP BY type"
)


def partition_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts by partition and type, published as ``partition:type:total``."""
    workspace = new_workspace_path(spark, "partition-counts")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    keys = ["partition_id", "type"]
    events_df = parse_events(
        stream_capture(spark, data_dir, "sensor_topic"), keep=["partition_id"]
    )
    counts.write_snapshots(
        counts.running_counts(events_df, keys),
        keys,
        totals_topic,
        f"{workspace}/checkpoint",
    ).wait()
    return read_latest_snapshot(
        totals_topic, f"partition_id bigint, {TYPE_COUNTS_SCHEMA}"
    ).drop("key")


PARTITION_TYPE_COUNTS_SQL = f"""
    SELECT partition_id, type, count(*) AS total, partition_id || ':' || {_MESSAGE_SQL} AS value
    FROM {sql.EVENTS} GROUP BY partition_id, type
"""


def watermarked_type_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each type's count and event-time range. The watermark drops no rows from this non-windowed aggregation."""
    workspace = new_workspace_path(spark, "type-spans")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    agg_exprs = [
        "count(*) AS total",
        "min(date_time) AS earliest",
        "max(date_time) AS latest",
    ]

    def start_job(records_df: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        time_ranges_df = (
            with_event_time(parse_events(records_df))
            .groupBy("type")
            .agg(*map(F.expr, agg_exprs))
        )
        return counts.write_snapshots(
            time_ranges_df, ["type"], totals_topic, checkpoint, trigger
        )

    replay_in_order(
        load_table(spark, data_dir, "sensor_topic"), start_job, columns=["msg_value"]
    )
    return read_latest_snapshot(
        totals_topic, f"{TYPE_COUNTS_SCHEMA}, earliest timestamp, latest timestamp"
    ).drop("key", "value")


WATERMARKED_TYPE_SPANS_SQL = f"""
    SELECT type, count(*) AS total, min(date_time) AS earliest, max(date_time) AS latest
    FROM {sql.EVENTS} GROUP BY type
"""


def count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job with one day of records per trigger and return all published snapshots."""
    workspace = new_workspace_path(spark, "snapshots")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    records_df = load_table(spark, data_dir, "sensor_topic")
    with TableReplay(
        records_df,
        time_bucket("msg_time", DAY),
        ["msg_value", "msg_time"],
        bytes_per_task=None,
    ) as replay:
        events_df = parse_events(
            read_topic(replay.topic(), EARLIEST), keep=["msg_time"]
        )
        counts_df = events_df.groupBy("type").agg(
            F.expr("count(*) AS total"), F.expr("max(msg_time) AS heard_at")
        )
        replay.run(
            lambda trigger: counts.write_snapshots(
                counts_df, ["type"], totals_topic, f"{workspace}/checkpoint", trigger
            )
        )
    snapshots_df = read_snapshots(
        totals_topic, f"{TYPE_COUNTS_SCHEMA}, heard_at timestamp"
    )
    trigger_days_df = snapshots_df.groupBy("snapshot").agg(
        to_utc_date(F.max("heard_at")).alias("trigger_day")
    )
    return snapshots_df.join(trigger_days_df, "snapshot").select(
        "trigger_day", "type", "total", "value"
    )


COUNT_SNAPSHOTS_SQL = f"""
    WITH daily AS (SELECT msg_time::date AS day, type, count(*) AS events FROM {sql.EVENTS} GROUP BY ALL)
    SELECT trigger_day, type, sum(events)::bigint AS total, {_MESSAGE_SQL} AS value
    FROM (SELECT DISTINCT day AS trigger_day FROM daily) JOIN daily ON day <= trigger_day
    GROUP BY trigger_day, type
"""


def file_to_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from sensor file ingestion to published counts and return the latest snapshot's messages."""
    workspace = new_workspace_path(spark, "file-chain")
    lines_topic = open_topic(spark, f"{workspace}/lines")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    lines_df = load_table(spark, data_dir, "sensor_files")
    with FileReplay(
        lines_df, assign_arrivals_by_equal_intervals(lines_df, "landed_at", 2)
    ) as replay:
        replay.run(
            partial(
                counts.count_files,
                replay.path,
                lines_topic,
                totals_topic,
                f"{workspace}/checkpoint",
            ),
            [0, 1],
        )
    return read_latest_snapshot(totals_topic).select("key", "value")


FILE_TO_PUBLISHED_COUNTS_SQL = f"SELECT NULL::varchar AS key, {_MESSAGE_SQL} AS value FROM ({RESUMED_FILE_COUNTS_SQL})"


def table_to_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``events`` table as sensor lines keyed by event id, and run the counting job on that topic."""
    workspace = new_workspace_path(spark, "table-counts")
    lines_topic = open_topic(spark, f"{workspace}/lines")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    events_df = load_table(spark, data_dir, "events")
    publish_keyed(
        events_df,
        "event_id",
        format_sensor_line(events_df, ["user_id", "ts", "event_type", "props"]),
        lines_topic,
    )
    counts.count_sensor_types(
        lines_topic,
        totals_topic,
        f"{workspace}/checkpoint",
        AVAILABLE_NOW,
        EARLIEST,
        detail=None,
    ).wait()
    return read_latest_snapshot(totals_topic).drop("key")


TABLE_TO_TOPIC_COUNTS_SQL = f"""
    SELECT *, {_MESSAGE_SQL} AS value
    FROM (SELECT split_part(coalesce(event_type, ''), ',', 1) AS type, count(*) AS total FROM events GROUP BY ALL)
"""


def sensor_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count and detail branches through a simulated outage of the totals topic and join their results."""
    workspace = new_workspace_path(spark, "fan-out")
    checkpoint = f"{workspace}/checkpoint"
    totals_topic = FailOnceTopic(
        open_topic(spark, f"{workspace}/totals"), trigger_number=1
    )
    records_df = load_table(spark, data_dir, "sensor_topic")

    def write_detail(events_df: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return append_events(events_df, f"{workspace}/detail", checkpoint, trigger)

    with TableReplay(
        records_df,
        assign_arrivals_by_equal_intervals(records_df, "msg_time", 2),
        ["msg_value"],
    ) as replay:

        def start_job() -> Job:
            return counts.count_sensor_types(
                replay.topic(),
                totals_topic,
                checkpoint,
                AVAILABLE_NOW,
                EARLIEST,
                write_detail,
            )

        for arrival in (0, 1):
            replay.deliver(arrival)
            supervise(start_job, restarts=1)

    agg_exprs = [
        "count(*) AS detail_rows",
        "count(date_time) AS timed_rows",
        "max(date_time) AS latest_time",
    ]
    detail_stats_df = (
        spark.read.parquet(f"{workspace}/detail")
        .groupBy(F.col("type").alias("stored"))
        .agg(*map(F.expr, agg_exprs))
    )
    joined_df = read_latest_snapshot(totals_topic).join(
        detail_stats_df, F.expr("type <=> stored"), "full"
    )
    return joined_df.selectExpr(
        "coalesce(type, stored) AS type",
        "total",
        "detail_rows",
        "timed_rows",
        "latest_time",
    )


SENSOR_FAN_OUT_SQL = f"""
    SELECT type, count(*) AS total, count(*) AS detail_rows, count(date_time) AS timed_rows,
           max(date_time) AS latest_time
    FROM {sql.EVENTS} GROUP BY type
"""


def backfill_then_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts from the sensor files, then update them from the topic's keyed records."""
    workspace = new_workspace_path(spark, "backfill")
    totals_topic = open_topic(spark, f"{workspace}/totals")
    history_df = load_table(spark, data_dir, "sensor_files")
    live_df = stream_capture(spark, data_dir, "sensor_topic")
    counts.backfill_and_count_events(
        history_df, live_df, totals_topic, f"{workspace}/checkpoint"
    ).wait()
    schema = "type string, history_total bigint, live_total bigint, total bigint"
    return read_latest_snapshot(totals_topic, schema).drop("key", "value")


BACKFILL_THEN_LIVE_COUNTS_SQL = f"""
    SELECT type, count(*) FILTER (NOT live) AS history_total, count(*) FILTER (live) AS live_total, count(*) AS total
    FROM (
        SELECT type, false AS live FROM {sql.FILE_EVENTS}
        UNION ALL SELECT type, true FROM {sql.EVENTS} WHERE key IS NOT NULL
    )
    GROUP BY type
"""


def deduplicated_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts per type, deduplicating redelivered events even across job restarts."""
    totals_topic = open_topic(spark, new_workspace_path(spark, "distinct-counts"))

    def start_job(records_df: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
        return counts.count_distinct_events(
            records_df, totals_topic, checkpoint, trigger
        )

    replay_in_order(
        load_table(spark, data_dir, "sensor_topic"),
        start_job,
        runs=[1, 1],
        columns=["msg_value"],
    )
    return read_latest_snapshot(
        totals_topic, f"{TYPE_COUNTS_SCHEMA}, duplicates bigint"
    ).drop("key", "value")


DEDUPLICATED_TYPE_COUNTS_SQL = f"""
    SELECT type, count(*) AS total, sum(copies - 1)::bigint AS duplicates
    FROM (SELECT type, count(*) AS copies FROM {sql.EVENTS} GROUP BY id, date_time, type, message)
    GROUP BY type
"""


def sensor_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per sensor and type over several triggers, upserting only the pairs that changed."""
    table = SensorCounts(spark, new_workspace_path(spark, "sensor-counts"))
    replay_in_order(
        load_table(spark, data_dir, "sensor_topic"), table.follow, columns=["msg_value"]
    )
    return table.read().withColumn("value", format_message(["id", "type", "total"]))


SENSOR_COUNT_UPSERT_SQL = f"""
    SELECT id, type, count(*) AS total, coalesce(id, 'null') || ':' || {_MESSAGE_SQL} AS value
    FROM {sql.EVENTS} GROUP BY id, type
"""


def top_sensors_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors of each type by running event count."""
    workspace = new_workspace_path(spark, "top-sensors")
    table = SensorCounts(spark, f"{workspace}/table")
    table.follow(
        stream_capture(spark, data_dir, "sensor_topic"), f"{workspace}/checkpoint"
    ).wait()
    return top_per_group(table.read(), "type", "id", 10)


TOP_SENSORS_PER_TYPE_SQL = f"""
    SELECT type, (row_number() OVER (PARTITION BY type ORDER BY total DESC, id))::int AS rank, id, total,
           total / sum(total) OVER (PARTITION BY type) AS share
    FROM ({SENSOR_COUNT_UPSERT_SQL}) WHERE type IS NOT NULL
    QUALIFY rank <= 10
"""
