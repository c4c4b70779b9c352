"""Topic subscriptions, and reports on consumers and topic traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.operators import offsets, traffic
from rillcast.operators.parsing import RECORD_ID_COLUMNS, decode_key_value, parse_events
from rillcast.plans import sql
from rillcast.session import new_workspace_path
from rillcast.sources.captures import open_captured_topic, load_table, stream_capture
from rillcast.sources.topics import EARLIEST, LATEST, read_topic
from rillcast.storage.tables import Table, keep_latest_by_key
from rillcast.streaming.jobs import Job, Trigger
from rillcast.streaming.relays import view_topic
from rillcast.streaming.replay import TableReplay, assign_arrivals_by_cutoffs
from rillcast.streaming.sinks import materialize_stream, write_batches, write_console

# When the late-joining consumer subscribes to the sensor topic, and when it is restarted.
JOINED_AT = datetime(2025, 2, 25, tzinfo=UTC)
RESTARTED_AT = datetime(2025, 3, 4, tzinfo=UTC)


def streamed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to all message topics from their earliest offsets and return every record with its metadata."""
    records_df = stream_capture(spark, data_dir, "message_topics")
    return materialize_stream(
        decode_key_value(
            records_df, keep=["topic", *RECORD_ID_COLUMNS, "msg_time", "time_type"]
        )
    )


STREAMED_ENVELOPES_SQL = f"""
    SELECT topic, partition_id, msg_offset, msg_time, time_type, key, value FROM {sql.records("message_topics")}
"""


def topic_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """View the ``notices`` topic from its earliest offsets and return the viewer's output."""
    work_dir = new_workspace_path(spark, "viewer")
    transcript = Table(spark, f"{work_dir}/transcript")
    notices_topic = open_captured_topic(spark, data_dir, "message_topics", "notices")
    view_topic(
        notices_topic,
        f"{work_dir}/checkpoint",
        starting_offsets=EARLIEST,
        transcript=transcript,
    ).wait()
    return transcript.read()


TOPIC_VIEWER_SQL = (
    f"SELECT key, value FROM {sql.records('message_topics')} WHERE topic = 'notices'"
)


def printed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed sensor stream to the console sink and return its transcript."""
    work_dir = new_workspace_path(spark, "console")
    transcript = Table(spark, f"{work_dir}/transcript")
    events_df = parse_events(stream_capture(spark, data_dir, "sensor_topic"))
    write_console(
        events_df, "append", f"{work_dir}/checkpoint", transcript=transcript
    ).wait()
    return transcript.read()


PRINTED_EVENTS_SQL = f"SELECT id, date_time, type, message FROM {sql.EVENTS}"


def topic_read_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor topic from the ``archive`` consumer's committed offsets, skipping lost records."""
    topic = open_captured_topic(spark, data_dir, "sensor_topic")
    starting_offsets = offsets.get_starting_offsets(
        topic.scan(), load_table(spark, data_dir, "offset_commits"), "archive"
    )
    return materialize_stream(
        decode_key_value(
            read_topic(topic, starting_offsets, fail_on_data_loss=False),
            keep=RECORD_ID_COLUMNS,
        )
    )


TOPIC_READ_FROM_OFFSETS_SQL = f"""
    SELECT partition_id, msg_offset, key, value
    FROM {sql.records("sensor_topic")}
    LEFT JOIN (FROM {sql.READER_OFFSETS} WHERE reader_name = 'archive') USING (partition_id)
    WHERE position IS NULL OR msg_offset >= position
"""


def topic_read_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor events per type from the latest offsets, including those published while the consumer is down."""
    work_dir = new_workspace_path(spark, "late-subscriber")
    checkpoint = f"{work_dir}/checkpoint"
    counts_table = Table(
        spark, f"{work_dir}/seen", lambda df: keep_latest_by_key(df, ["type"])
    )
    agg_exprs = [
        "count(*) AS total",
        "min(msg_time) AS first_msg_time",
        "max(msg_time) AS last_msg_time",
    ]
    records_df = load_table(spark, data_dir, "sensor_topic")
    with TableReplay(
        records_df,
        assign_arrivals_by_cutoffs("msg_time", JOINED_AT, RESTARTED_AT),
        ["msg_value", "msg_time"],
    ) as replay:

        def start_job(trigger: Trigger) -> Job:
            events_df = parse_events(
                read_topic(replay.topic(), LATEST, checkpoint=checkpoint),
                keep=["msg_time"],
            )
            counts_df = events_df.groupBy("type").agg(*map(F.expr, agg_exprs))
            return write_batches(
                counts_df, counts_table.merge, "update", checkpoint, trigger
            )

        replay.run(start_job, [0, 1])
        replay.run(start_job, [2])
    return counts_table.read()


TOPIC_READ_FROM_LATEST_SQL = f"""
    SELECT type, count(*) AS total, min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
    FROM {sql.EVENTS} WHERE msg_time >= TIMESTAMP '{JOINED_AT.date()}' GROUP BY type
"""


def topic_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consumer's unread offset ranges that the sensor topic no longer retains."""
    committed_offsets_df = offsets.get_committed_offsets(
        load_table(spark, data_dir, "offset_commits")
    )
    return offsets.find_lost_offsets(
        load_table(spark, data_dir, "sensor_topic"), committed_offsets_df
    )


TOPIC_LOST_OFFSETS_SQL = f"""
    SELECT reader_name, partition_id, first_lost, msg_offset - 1 AS last_lost, msg_offset - first_lost AS lost_count
    FROM (
        SELECT *, coalesce(lag(msg_offset) OVER (PARTITION BY reader_name, partition_id ORDER BY msg_offset) + 1,
                           position) AS first_lost
        FROM sensor_topic JOIN {sql.READER_OFFSETS} USING (partition_id) WHERE msg_offset >= position
    )
    WHERE first_lost < msg_offset
"""


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag per partition of the sensor topic."""
    committed_offsets_df = offsets.get_committed_offsets(
        load_table(spark, data_dir, "offset_commits")
    )
    return offsets.compute_consumer_lag(
        load_table(spark, data_dir, "sensor_topic"), committed_offsets_df
    )


READER_LAG_SQL = f"""
    SELECT reader_name, partition_id, position, max(msg_offset) + 1 AS end_offset,
           count(*) FILTER (msg_offset >= coalesce(position, msg_offset)) AS unread,
           min(msg_time AT TIME ZONE 'UTC') FILTER (msg_offset >= coalesce(position, msg_offset)) AS oldest_unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT reader_name) FROM offset_commits)) AS reader_name FROM sensor_topic)
    LEFT JOIN {sql.READER_OFFSETS} USING (reader_name, partition_id)
    GROUP BY reader_name, partition_id, position
"""


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily load on each partition of the sensor topic, including its most frequent key."""
    return traffic.profile_partitions(load_table(spark, data_dir, "sensor_topic"))


TOPIC_PARTITION_PROFILE_SQL = f"""
    SELECT partition_id, day, count(*) AS records, count(*) - count(msg_key) AS keyless,
           sum(bytes)::bigint AS value_bytes, max(bytes) AS max_value_bytes,
           first(key ORDER BY key_records DESC, msg_key) AS top_key, max(key_records) AS top_key_records
    FROM (
        SELECT *, msg_time::date AS day, coalesce(octet_length(msg_value), 0) AS bytes,
               count(msg_key) OVER (PARTITION BY partition_id, msg_time::date, msg_key) AS key_records
        FROM {sql.records("sensor_topic")}
    )
    GROUP BY partition_id, day
"""


def file_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sensor files with the topic, reporting lines that are missing or extra in the topic."""
    lines_df, records_df = (
        load_table(spark, data_dir, name) for name in ("sensor_files", "sensor_topic")
    )
    return traffic.reconcile_lines(lines_df, records_df)


FILE_TOPIC_RECONCILIATION_SQL = f"""
    SELECT line_text, coalesce(files, 0) AS in_files, coalesce(sent, 0) AS in_topic,
           if(in_files > in_topic, 'missing', 'extra') AS status
    FROM (SELECT line_text, count(*) AS files FROM sensor_files GROUP BY line_text)
    FULL JOIN (
        SELECT value AS line_text, count(*) AS sent FROM {sql.records("sensor_topic")}
        WHERE key IS NULL AND value IS NOT NULL GROUP BY value
    ) USING (line_text)
    WHERE in_files != in_topic
"""
