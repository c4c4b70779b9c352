"""Batch decoding, tokenising and parsing of tables. Parsing is row-wise and needs no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.text import (
    decode_utf8,
    extract_fields,
    format_message,
    split_tokens,
)
from rillcast.functions.times import parse_event_time
from rillcast.operators.parsing import RECORD_ID_COLUMNS, decode_key_value, parse_events
from rillcast.plans import sql
from rillcast.sources.captures import load_table

_LINE_KEY_COLUMNS = ("file_id", "line_no")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of every record of the message topics."""
    return decode_key_value(
        load_table(spark, data_dir, "message_topics"),
        keep=["topic", *RECORD_ID_COLUMNS],
    )


DECODED_MESSAGES_SQL = f"SELECT topic, partition_id, msg_offset, key, value FROM {sql.records('message_topics')}"


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor message on commas and count the tokens."""
    tokens = split_tokens(decode_utf8("msg_value"), ",").alias("tokens")
    tokens_df = load_table(spark, data_dir, "sensor_topic").select(
        *RECORD_ID_COLUMNS, tokens
    )
    return tokens_df.withColumn("n_tokens", F.array_size("tokens"))


MESSAGE_TOKENS_SQL = f"SELECT partition_id, msg_offset, tokens, len(tokens)::int AS n_tokens FROM {sql.EVENTS}"


def published_total_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each published total into one row per colon-delimited token, exposing types that contain a colon."""
    tokens = F.posexplode(split_tokens(decode_utf8("msg_value"), ":")).alias(
        "place", "token"
    )
    return load_table(spark, data_dir, "totals_topics").select(
        "topic", *RECORD_ID_COLUMNS, tokens
    )


PUBLISHED_TOTAL_TOKENS_SQL = f"""
    SELECT topic, partition_id, msg_offset, generate_subscripts(tokens, 1)::int - 1 AS place, unnest(tokens) AS token
    FROM (SELECT *, string_split(value, ':') AS tokens FROM {sql.records("totals_topics")})
"""


def file_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of each sensor file line by position into named string columns."""
    lines_df = load_table(spark, data_dir, "sensor_files").withColumn(
        "tokens", split_tokens("line_text")
    )
    return lines_df.select(
        *_LINE_KEY_COLUMNS,
        *extract_fields("tokens", ["id", "time_text", "type", "message"]),
    )


FILE_LINE_FIELDS_SQL = f"SELECT file_id, line_no, id, tokens[2] AS time_text, type, message FROM {sql.FILE_EVENTS}"


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor message's raw time field and its parsed timestamp, which is null if parsing fails."""
    fields_df = parse_events(
        load_table(spark, data_dir, "sensor_topic"),
        ["id", "time_text"],
        keep=RECORD_ID_COLUMNS,
    )
    return fields_df.select(
        *RECORD_ID_COLUMNS,
        "time_text",
        parse_event_time("time_text").alias("date_time"),
    )


EVENT_TIME_PARSE_SQL = f"SELECT partition_id, msg_offset, tokens[2] AS time_text, date_time FROM {sql.EVENTS}"


def file_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor file's event-time range and the number of lines without a valid timestamp."""
    events_df = parse_events(
        load_table(spark, data_dir, "sensor_files"),
        source="line_text",
        keep=["file_id"],
    )
    agg_exprs = [
        "count_if(date_time IS NULL) AS untimed",
        "min(date_time) AS earliest",
        "max(date_time) AS latest",
    ]
    return events_df.groupBy("file_id").agg(*map(F.expr, agg_exprs))


FILE_TIME_SPANS_SQL = f"""
    SELECT file_id, count(*) - count(date_time) AS untimed, min(date_time) AS earliest, max(date_time) AS latest
    FROM {sql.FILE_EVENTS} GROUP BY file_id
"""


def sensor_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record of the sensor topic into a typed event."""
    return parse_events(
        load_table(spark, data_dir, "sensor_topic"), keep=RECORD_ID_COLUMNS
    )


SENSOR_EVENT_PARSE_SQL = (
    f"SELECT partition_id, msg_offset, id, date_time, type, message FROM {sql.EVENTS}"
)


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the sensor files into a typed event."""
    return parse_events(
        load_table(spark, data_dir, "sensor_files"),
        source="line_text",
        keep=_LINE_KEY_COLUMNS,
    )


FILE_EVENTS_SQL = (
    f"SELECT file_id, line_no, id, date_time, type, message FROM {sql.FILE_EVENTS}"
)


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every sensor event as an ``id:type:message`` string."""
    events_df = sensor_event_parse(spark, data_dir)
    return events_df.select(
        *RECORD_ID_COLUMNS, format_message(["id", "type", "message"]).alias("value")
    )


EVENT_MESSAGES_SQL = f"""
    SELECT partition_id, msg_offset,
           coalesce(id, 'null') || ':' || coalesce(type, 'null') || ':' || coalesce(message, 'null') AS value
    FROM {sql.EVENTS}
"""
