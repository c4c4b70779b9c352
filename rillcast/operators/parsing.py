"""Decoding, parsing and serialization of records and events, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from rillcast.functions.columns import ColumnOrName
from rillcast.functions.text import (
    decode_utf8,
    extract_fields,
    format_message,
    split_tokens,
)
from rillcast.functions.times import parse_event_time, to_utc_ntz
from rillcast.operators.planning import evaluate_once

# Sensor lines have the format "id,date_time,type,message".
EVENT_FIELDS = ("id", "date_time", "type", "message")
EVENT_SCHEMA = "id string, date_time timestamp, type string, message string"
EVENT_TIME = "date_time"

# A record's unique key within its topic, and the sort key for arrival order.
RECORD_ID_COLUMNS = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *RECORD_ID_COLUMNS)

# CSV and JSON writer options for microsecond-precision timestamps. Reads are faster without them.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def decode_key_value(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns followed by each record's ``key`` and ``value`` decoded as UTF-8."""
    return records_df.select(
        *keep,
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("value"),
    )


def extract_sensor_id(source: ColumnOrName = "msg_value") -> Column:
    """Extract the id from a sensor line without splitting the remaining fields."""
    return F.substring_index(decode_utf8(source), ",", 1)


def parse_events(
    records_df: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    sep: str = ",",
    source: str = "msg_value",
    keep: Sequence[str] = (),
    time_field: str = EVENT_TIME,
) -> DataFrame:
    """Parse the binary or string column ``source`` into ``fields``, producing one row per input row.

    Fields are untrimmed strings, except ``time_field``, which is a timestamp. No rows are rejected: missing
    fields and unparseable timestamps become null.
    """
    tokens_df = records_df.select(
        *keep, split_tokens(decode_utf8(source), sep).alias("_tokens")
    )
    events_df = tokens_df.select(*keep, *extract_fields("_tokens", fields))
    return (
        events_df.withColumn(time_field, parse_event_time(time_field))
        if time_field in fields
        else events_df
    )


def parse_timestamped_events(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``date_time`` and the given event or record columns for events with a valid timestamp."""
    events_df = parse_events(
        records_df, keep=[name for name in columns if name not in EVENT_FIELDS]
    )
    return events_df.select(evaluate_once(EVENT_TIME, *columns)).filter(
        f"{EVENT_TIME} IS NOT NULL"
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Parse and validate records. Invalid records include the first failure ``reason`` and their ``raw`` content."""
    field_count = F.size(split_tokens(decode_utf8("msg_value")))
    counted_df = records_df.withColumn("fields", field_count)
    reason = f"""
        CASE WHEN msg_value IS NULL THEN 'null_value'
             WHEN fields < {len(EVENT_FIELDS)} THEN 'too_few_fields'
             WHEN fields > {len(EVENT_FIELDS)} THEN 'too_many_fields'
             WHEN id = '' THEN 'empty_id'
             WHEN date_time IS NULL THEN 'bad_time'
             WHEN type = '' THEN 'empty_type'
        END"""
    events_df = parse_events(
        counted_df, keep=[*ARRIVAL_ORDER, "msg_key", "msg_value", "fields"]
    )
    raw = "if(reason IS NULL, NULL, struct(msg_time, msg_key, msg_value)) AS raw"
    return events_df.withColumn("reason", F.expr(reason)).selectExpr(
        *RECORD_ID_COLUMNS, *EVENT_FIELDS, "reason", raw
    )


def format_sensor_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """Format ``columns`` as an unquoted sensor line, with second-precision UTC timestamps and nulls as empty fields."""

    def format_field(name: str) -> ColumnOrName:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, TimestampType | TimestampNTZType):
            return name
        timestamp_ntz = (
            to_utc_ntz(name) if isinstance(data_type, TimestampType) else F.col(name)
        )
        return F.substring_index(timestamp_ntz.cast("string"), ".", 1)

    return format_message([format_field(name) for name in columns], sep=",", null="")


def event_to_json() -> Column:
    """Serialize a parsed event and its record id columns as a JSON object."""
    return F.to_json(F.struct(*RECORD_ID_COLUMNS, *EVENT_FIELDS), ISO_TIMESTAMP_OPTIONS)


def parse_json_events(records_df: DataFrame) -> DataFrame:
    """Parse records written with :func:`event_to_json` into their key, JSON string and individual fields."""
    payload = F.from_json(
        "value", f"partition_id bigint, msg_offset bigint, {EVENT_SCHEMA}"
    )
    parsed_df = decode_key_value(records_df).select(
        "key", "value", F.inline(F.array(payload))
    )
    return parsed_df.select(*RECORD_ID_COLUMNS, "key", "value", *EVENT_FIELDS)
