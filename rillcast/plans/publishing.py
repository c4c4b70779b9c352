"""Writing tables, files and streams to topics, directories and custom sinks, and reading them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.text import format_message
from rillcast.operators.counting import count_by
from rillcast.operators.offsets import with_key_positions
from rillcast.operators.parsing import (
    ARRIVAL_ORDER,
    RECORD_ID_COLUMNS,
    decode_key_value,
    parse_events,
    parse_json_events,
)
from rillcast.plans import sql
from rillcast.session import new_workspace_path
from rillcast.sources.captures import open_captured_topic, load_table, stream_capture
from rillcast.sources.files import read_lines
from rillcast.sources.topics import EARLIEST, open_topic, publish_keyed, read_topic
from rillcast.streaming.counts import running_counts
from rillcast.streaming.drills import FailOnceWriter
from rillcast.streaming.jobs import Job, supervise
from rillcast.streaming.relays import relay_as_json, publish_file_lines
from rillcast.streaming.replay import (
    FileReplay,
    TableReplay,
    assign_arrivals_by_equal_intervals,
)
from rillcast.streaming.sinks import materialize_stream, write_foreach, write_topic
from rillcast.streaming.writers import ExactlyOnceFolder


def _latest(df: DataFrame, batch_column: str) -> DataFrame:
    """Return the rows of the last micro-batch. ``batch_column`` must increase from one micro-batch to the next."""
    return df.filter(F.col(batch_column) == df.agg(F.max(batch_column)).scalar())


def keyed_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound messages to their target topics, preserving per-key order, and read them back."""
    topics = open_topic(spark, new_workspace_path(spark, "outbound"))
    outbound_df = load_table(spark, data_dir, "outbound_messages")
    publish_keyed(
        outbound_df, "msg_key", "msg_value", topics, topic="topic", order=["message_id"]
    )
    published_df = with_key_positions(
        decode_key_value(topics.scan(), keep=["topic", *RECORD_ID_COLUMNS])
    )
    return published_df.select(
        "topic", "key", "value", "key_position", *RECORD_ID_COLUMNS
    )


def lines_keyed_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor files' lines keyed by file name, so that a consumer gets each file in order."""
    topic = open_topic(spark, new_workspace_path(spark, "keyed-lines"))
    publish_keyed(
        load_table(spark, data_dir, "sensor_files"),
        "file_name",
        "line_text",
        topic,
        order=["line_no"],
    )
    published_df = with_key_positions(
        decode_key_value(topic.scan(), keep=["topic", *RECORD_ID_COLUMNS])
    )
    return published_df.select("key", "value", "key_position")


LINES_KEYED_BY_FILE_SQL = """
    SELECT file_name AS key, line_text AS value,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS key_position
    FROM sensor_files
"""


def watched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor files from a landing directory and return every line."""
    with FileReplay(load_table(spark, data_dir, "sensor_files")) as replay:
        replay.deliver(0)
        return materialize_stream(read_lines(spark, replay.path))


WATCHED_LINES_SQL = "SELECT line_text AS value FROM sensor_files"


def file_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lines of incoming sensor files to a topic, across a restart, and read the topic back."""
    work_dir = new_workspace_path(spark, "shipping")
    topic = open_topic(spark, f"{work_dir}/lines")
    lines_df = load_table(spark, data_dir, "sensor_files")
    with FileReplay(
        lines_df, assign_arrivals_by_equal_intervals(lines_df, "landed_at", 2)
    ) as replay:
        for arrival in (0, 1):
            replay.deliver(arrival)
            publish_file_lines(replay.path, topic, f"{work_dir}/checkpoint").wait()
    return decode_key_value(topic.scan())


FILE_LINES_TO_TOPIC_SQL = (
    "SELECT NULL::varchar AS key, line_text AS value FROM sensor_files"
)


def published_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``topic:partition:total`` for every partition of the message topics and return the last micro-batch."""
    work_dir = new_workspace_path(spark, "partition-sizes")
    target_topic = open_topic(spark, f"{work_dir}/sizes")
    counts_df = count_by(
        stream_capture(spark, data_dir, "message_topics"), ["topic", "partition_id"]
    )
    write_topic(
        counts_df,
        format_message(counts_df.columns),
        target_topic,
        "complete",
        f"{work_dir}/checkpoint",
    ).wait()
    return decode_key_value(_latest(target_topic.scan(), "msg_time"))


PUBLISHED_PARTITION_SIZES_SQL = """
    SELECT NULL::varchar AS key, topic || ':' || partition_id || ':' || count(*) AS value
    FROM message_topics GROUP BY topic, partition_id
"""


def events_json_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the sensor topic to a JSON topic keyed by sensor, and read the events back."""
    work_dir = new_workspace_path(spark, "json-relay")
    target_topic = open_topic(spark, f"{work_dir}/events")
    relay_as_json(
        open_captured_topic(spark, data_dir, "sensor_topic"),
        target_topic,
        f"{work_dir}/checkpoint",
    ).wait()
    return parse_json_events(target_topic.scan())


def custom_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event to a foreach sink with one injected connection failure and return the committed rows."""
    work_dir = new_workspace_path(spark, "custom-sink")
    records_df = load_table(spark, data_dir, "sensor_topic")
    with TableReplay(
        records_df,
        assign_arrivals_by_equal_intervals(records_df, "msg_time", 2),
        [*RECORD_ID_COLUMNS, "msg_value"],
    ) as replay:
        events_df = parse_events(
            read_topic(replay.topic(), EARLIEST), keep=RECORD_ID_COLUMNS
        )
        messages_df = events_df.select(
            *RECORD_ID_COLUMNS, format_message(["id", "type", "message"]).alias("value")
        )
        sink = ExactlyOnceFolder(spark, f"{work_dir}/target", messages_df.schema)
        failure_points = (
            records_df.select(*ARRIVAL_ORDER)
            .orderBy(*map(F.desc, ARRIVAL_ORDER))
            .select(*RECORD_ID_COLUMNS)
            .take(1)
        )
        pending_failures, observed_failures = [], []

        def start_job() -> Job:
            writer = (
                FailOnceWriter(sink.new_writer(), pending_failures.pop().asDict())
                if pending_failures
                else sink.new_writer()
            )
            return write_foreach(
                messages_df, writer, "append", f"{work_dir}/checkpoint"
            )

        for arrival in (0, 1):
            # The first attempt at each arrival batch fails if it reaches the final record of the whole input.
            pending_failures[:] = failure_points
            replay.deliver(arrival)
            observed_failures += supervise(start_job, restarts=1)
    if len(observed_failures) != len(failure_points):
        raise RuntimeError(
            f"the drill should have survived {len(failure_points)} failed sends, not {len(observed_failures)}"
        )
    return sink.read()


def delivered_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the running counts to a foreach sink as ``type:total`` messages and return the last micro-batch."""
    work_dir = new_workspace_path(spark, "delivered-counts")
    counts_df = running_counts(
        parse_events(stream_capture(spark, data_dir, "sensor_topic"))
    )
    messages_df = counts_df.withColumn("value", format_message(["type", "total"]))
    sink = ExactlyOnceFolder(spark, f"{work_dir}/target", messages_df.schema)
    write_foreach(
        messages_df, sink.new_writer(), "complete", f"{work_dir}/checkpoint"
    ).wait()
    return _latest(sink.read(), "epoch_id").drop("epoch_id")


DELIVERED_TYPE_COUNTS_SQL = f"""
    SELECT type, count(*) AS total, coalesce(type, 'null') || ':' || count(*) AS value FROM {sql.EVENTS} GROUP BY type
"""
