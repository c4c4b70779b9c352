"""Strict timestamp and date parsing, and date arithmetic in UTC."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's casts also accept time-only strings, region-based zone ids and trailing text, so validate the format first.
# The standard pattern is a fast path: a special case of the NTZ pattern that matches several times faster.
_STANDARD_TIMESTAMP_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NTZ_TIMESTAMP_PATTERN = r"\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?)?)?)?\s*\z"
_TZ_TIMESTAMP_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\s*\z"
_DATE_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d-\d\d\s*\z"


def parse_event_time(column: ColumnOrName) -> Column:
    """Parse ``yyyy-M-d H:m:s`` with an optional ``T``, fractional seconds and zone offset, or return null if invalid.

    Timestamps without an offset are interpreted as UTC and may omit trailing fields.
    """
    text = as_column(column)
    utc_timestamp = from_utc_ntz(text.try_cast("timestamp_ntz"))
    is_ntz = text.rlike(_STANDARD_TIMESTAMP_PATTERN) | text.rlike(
        _NTZ_TIMESTAMP_PATTERN
    )
    return F.when(is_ntz, utc_timestamp).when(
        text.rlike(_TZ_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    )


def parse_date(column: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid dates and other formats become null."""
    text = as_column(column)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def seconds(duration: timedelta) -> int:
    """Convert a duration to seconds. Raise ValueError unless it is a positive whole number of seconds."""
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(f"expected a positive number of whole seconds, got {duration}")
    return int(duration.total_seconds())


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{seconds(duration)} seconds"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(column: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains a timestamp."""
    return F.floor(F.unix_seconds(column) / seconds(width))


def bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return F.timestamp_seconds(as_column(bucket) * seconds(width))


def to_utc_date(column: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(column, DAY).cast("int"))


def to_utc_ntz(column: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(column)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def from_utc_ntz(column: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = as_column(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Coerce a timestamp, timestamp_ntz, date or string column to timestamp, assuming UTC if it has no time zone."""
    type_name = df.schema[name].dataType.typeName()
    if type_name == "timestamp":
        return F.col(name)
    if type_name in ("timestamp_ntz", "date"):
        return from_utc_ntz(F.col(name).cast("timestamp_ntz"))
    if type_name == "string":
        return parse_event_time(name)
    raise TypeError(f"the column {name} holds {type_name} values, which are not times")
