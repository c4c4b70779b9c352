"""Writing streams to archives, quarantine tables and upserted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.text import decode_utf8
from rillcast.operators.parsing import (
    EVENT_SCHEMA,
    RECORD_ID_COLUMNS,
    decode_key_value,
    parse_events,
)
from rillcast.operators.totals import compute_daily_increments, parse_totals
from rillcast.plans import sql
from rillcast.plans.live import stream_capture_to_live_table
from rillcast.session import new_workspace_path
from rillcast.sources.captures import open_captured_topic, load_table, stream_capture
from rillcast.sources.files import read_csv_archive
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.archive import (
    archive_events,
    compact_archive,
    read_archive,
    read_compacted,
)
from rillcast.streaming.ingest import quarantine_lines
from rillcast.streaming.jobs import fan_out
from rillcast.streaming.live.latest import (
    DistinctEvents,
    LatestValues,
    SensorStates,
    SiteTotals,
)
from rillcast.streaming.replay import (
    TableReplay,
    assign_arrivals_by_equal_intervals,
    replay_in_order,
)
from rillcast.streaming.sinks import append_events, materialize_stream, write_csv_stream

_TOTALS_SQL = f"""(
    SELECT *, regexp_replace(value, ':[0-9]+$', '') AS type,
           try_cast(regexp_extract(value, '[0-9]+$') AS bigint) AS total
    FROM {sql.records("totals_topics")} WHERE regexp_matches(value, ':[0-9]{{1,18}}$')
)"""


def appended_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each event of the parsed sensor stream to a Parquet table exactly once."""
    return materialize_stream(
        parse_events(
            stream_capture(spark, data_dir, "sensor_topic"), keep=RECORD_ID_COLUMNS
        )
    )


APPENDED_EVENTS_SQL = (
    f"SELECT partition_id, msg_offset, id, date_time, type, message FROM {sql.EVENTS}"
)


def archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the free text of the message topics as CSV, preserving commas, quotes and line breaks."""
    work_dir = new_workspace_path(spark, "message-archive")
    messages_df = decode_key_value(
        stream_capture(spark, data_dir, "message_topics"), keep=["topic"]
    )
    write_csv_stream(
        messages_df, f"{work_dir}/archive", f"{work_dir}/checkpoint"
    ).wait()
    return read_csv_archive(
        spark.read, f"{work_dir}/archive", "topic string, key string, value string"
    )


ARCHIVED_MESSAGES_SQL = f"SELECT topic, key, value FROM {sql.records('message_topics')}"


def mirrored_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the parsed stream to a Parquet table and a CSV archive, and count events per type in each."""
    work_dir = new_workspace_path(spark, "mirrors")
    sinks = {
        "table": lambda events_df, checkpoint: append_events(
            events_df, f"{work_dir}/table", checkpoint
        ),
        "archive": lambda events_df, checkpoint: write_csv_stream(
            events_df, f"{work_dir}/archive", checkpoint
        ),
    }
    fan_out(
        parse_events(stream_capture(spark, data_dir, "sensor_topic")),
        sinks,
        f"{work_dir}/checkpoint",
    ).wait()
    table_df = (
        spark.read.schema(EVENT_SCHEMA)
        .parquet(f"{work_dir}/table")
        .selectExpr("type", "false AS archived")
    )
    combined_df = table_df.unionByName(
        read_archive(spark, f"{work_dir}/archive").selectExpr(
            "type", "true AS archived"
        )
    )
    return combined_df.groupBy("type").agg(
        F.expr("count_if(NOT archived) AS in_table"),
        F.expr("count_if(archived) AS in_archive"),
    )


MIRRORED_EVENT_COUNTS_SQL = f"SELECT type, count(*) AS in_table, count(*) AS in_archive FROM {sql.EVENTS} GROUP BY type"


def sensor_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sensor stream as CSV, across a restart, and read the archive back."""
    work_dir = new_workspace_path(spark, "archive")
    records_df = load_table(spark, data_dir, "sensor_topic")
    with TableReplay(
        records_df,
        assign_arrivals_by_equal_intervals(records_df, "msg_time", 2),
        ["msg_value", "msg_time"],
    ) as replay:
        for arrival in (0, 1):
            replay.deliver(arrival)
            archive_events(
                replay.topic(), f"{work_dir}/archive", f"{work_dir}/checkpoint"
            ).wait()
    return read_archive(spark, f"{work_dir}/archive")


SENSOR_CSV_ARCHIVE_SQL = f"SELECT id, date_time, type, message FROM {sql.EVENTS}"


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CSV archive into a table partitioned by event day, and summarise each partition."""
    work_dir = new_workspace_path(spark, "compaction")
    archive_events(
        open_captured_topic(spark, data_dir, "sensor_topic"),
        f"{work_dir}/archive",
        f"{work_dir}/checkpoint",
    ).wait()
    compact_archive(spark, f"{work_dir}/archive", f"{work_dir}/table").wait()

    # Count files by their first row (row_index = 0) to avoid grouping or shuffling file paths.
    compacted_df = read_compacted(spark, f"{work_dir}/table")
    return compacted_df.groupBy("event_day").agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT id) AS sensors"),
        F.expr("count(DISTINCT type) AS types"),
        F.expr("count_if(message IS NULL) AS null_messages"),
        F.expr("count_if(_metadata.row_index = 0) AS n_files"),
    )


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid sensor lines as events and return the quarantined lines with their rejection reasons."""
    work_dir = new_workspace_path(spark, "quarantine")
    accepted = Table(spark, f"{work_dir}/accepted")
    quarantine = Table(spark, f"{work_dir}/quarantine")
    quarantine_lines(
        stream_capture(spark, data_dir, "sensor_topic"),
        accepted,
        quarantine,
        f"{work_dir}/checkpoint",
    ).wait()
    return quarantine.read().select(
        *RECORD_ID_COLUMNS, decode_utf8("msg_value").alias("value"), "reason"
    )


SENSOR_LINE_QUARANTINE_SQL = f"""
    SELECT partition_id, msg_offset, value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN len(tokens) < 4 THEN 'too_few_fields'
                WHEN len(tokens) > 4 THEN 'too_many_fields'
                WHEN id = '' THEN 'empty_id'
                WHEN date_time IS NULL THEN 'bad_time'
                WHEN type = '' THEN 'empty_type'
           END AS reason
    FROM {sql.EVENTS} WHERE reason IS NOT NULL
"""


def event_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sensor topic and the sensor files into one deduplicated event table."""
    events_table = stream_capture_to_live_table(
        spark, data_dir, "sensor_topic", DistinctEvents
    )
    events_table.merge_lines(
        load_table(spark, data_dir, "sensor_files"), Delivery("sensor files", 0)
    )
    return events_table.read()


EVENT_TABLE_MERGE_SQL = f"""
    SELECT id, date_time, type, message, count(msg_time) AS topic_copies, count(landed_at) AS file_copies,
           min(coalesce(msg_time, landed_at AT TIME ZONE 'UTC')) AS first_seen
    FROM (FROM {sql.EVENTS} UNION ALL BY NAME FROM {sql.FILE_EVENTS})
    WHERE date_time IS NOT NULL GROUP BY ALL
"""


def sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest message per type, across a restart."""
    states_table = SensorStates(spark, new_workspace_path(spark, "sensor-states"))
    records_df = load_table(spark, data_dir, "sensor_topic").drop(
        "msg_key", "topic", "time_type"
    )
    replay_in_order(records_df, states_table.follow, runs=[1, 1])
    return states_table.read()


SENSOR_LATEST_STATE_SQL = f"""
    SELECT id, type, date_time, message, count(*) OVER (PARTITION BY id, type) AS events
    FROM {sql.TIMED_EVENTS} WHERE type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, type ORDER BY date_time DESC, msg_time DESC, partition_id DESC, msg_offset DESC
    ) = 1
"""


def topic_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the message topics as a table of each key's latest value, treating tombstones as deletes."""
    values_table = LatestValues(spark, new_workspace_path(spark, "latest-values"))
    replay_in_order(
        load_table(spark, data_dir, "message_topics"), values_table.follow, runs=[2]
    )
    return values_table.read()


TOPIC_LATEST_VALUES_SQL = f"""
    SELECT topic, partition_id, key, value, msg_offset FROM {sql.records("message_topics")} WHERE key IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, key) AND value IS NOT NULL
"""


def latest_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest published totals across sites, per type."""
    return stream_capture_to_live_table(
        spark, data_dir, "totals_topics", SiteTotals
    ).across_sites()


LATEST_PUBLISHED_TOTALS_SQL = f"""
    SELECT type, count(*) AS sites, sum(total)::bigint AS total, max(msg_time) AS updated_at
    FROM (
        FROM {_TOTALS_SQL}
        QUALIFY row_number() OVER (
            PARTITION BY topic, type ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC
        ) = 1
    )
    GROUP BY type
"""


def published_total_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sites' running totals to daily increments, detecting counter resets."""
    return compute_daily_increments(
        parse_totals(load_table(spark, data_dir, "totals_topics"))
    )


PUBLISHED_TOTAL_INCREMENTS_SQL = f"""
    SELECT topic, type, msg_time::date AS day, count(*) AS messages,
           sum(if(total < previous, total, total - previous))::bigint AS increase,
           count(*) FILTER (total < previous) AS resets
    FROM (
        SELECT *, lag(total, 1, total) OVER sent AS previous FROM {_TOTALS_SQL}
        WINDOW sent AS (PARTITION BY topic, type ORDER BY msg_time, partition_id, msg_offset)
    )
    GROUP BY ALL
"""
