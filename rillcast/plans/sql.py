"""DuckDB SQL fragments shared by the plans' validation queries. Timestamps are timezone-naive and in UTC."""

from rillcast.sources.files import WEATHER_MEASURES

# Matches the longest complete or truncated UTF-8 sequence in hex-encoded bytes, falling back to a single byte.
_UTF8_UNIT = (
    "(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}"
    "|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:C[2-9A-F]|D.)[89AB]."
    "|.."
)


def text(column: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    byte_sequences = f"regexp_extract_all(hex({column}), '{_UTF8_UNIT}')"
    lossy_decoded = f"array_to_string([coalesce(try(decode(unhex(unit))), chr(65533)) FOR unit IN {byte_sequences}], '')"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce(try(decode({column})), {lossy_decoded}) END"


def parse_timestamp(column: str) -> str:
    """Return SQL that parses an event timestamp, yielding NULL for invalid input."""
    trimmed = rf"regexp_replace({column}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    date_pattern = r"\d{4}-\d\d?-\d\d?"
    hour_pattern = r"[ T]([01]?\d|2[0-3])"
    aware_pattern = (
        rf"{date_pattern}{hour_pattern}:\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d:\d\d)"
    )
    naive_pattern = (
        rf"\d{{4}}(-\d\d?)?|{date_pattern}({hour_pattern}(:\d\d?(:\d\d?(\.\d+)?)?)?)?"
    )
    default_suffix = f"substr('-01-01 00:00:00', 3 * len(regexp_extract_all({trimmed}, '[- T:]')) + 1)"
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{aware_pattern}') THEN try_cast({trimmed} AS timestamptz) AT TIME ZONE 'UTC'
        WHEN regexp_full_match({trimmed}, '{naive_pattern}') THEN try_cast({trimmed} || {default_suffix} AS timestamp)
    END"""


def number(column: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding NULL for invalid or non-finite values."""
    value = rf"try_cast(regexp_extract({column}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS double)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def side(key: str) -> str:
    """Return SQL that assigns a key to train or holdout, using a hash-based 80/20 split with seed 1."""
    return f"if(('0x' || left(md5('1:' || {key}), 8))::bigint < 0.8 * 4294967296, 'train', 'holdout')"


def records(table: str) -> str:
    """Return a subquery that selects a topic's records with their decoded ``key`` and ``value``."""
    return f"""(
        SELECT * REPLACE (msg_time AT TIME ZONE 'UTC' AS msg_time),
               {text("msg_key")} AS key, {text("msg_value")} AS value
        FROM {table}
    )"""


def _build_events_sql(source: str, line_column: str) -> str:
    return f"""(
        SELECT *, tokens[1] AS id, {parse_timestamp("tokens[2]")} AS date_time, tokens[3] AS type, tokens[4] AS message
        FROM (SELECT *, string_split({line_column}, ',') AS tokens FROM {source})
    )"""


EVENTS = _build_events_sql(records("sensor_topic"), "value")
TIMED_EVENTS = f"(SELECT * FROM {EVENTS} WHERE date_time IS NOT NULL)"
FILE_EVENTS = _build_events_sql("sensor_files", "line_text")

READER_OFFSETS = """(
    SELECT reader_name, partition_id, next_offset AS position FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY reader_name, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
)"""

WEATHER = rf"""(
    SELECT row_id, station_id, loaded_at,
           try_cast(regexp_extract(obs_date, '^\s*(\d{{4}}-\d\d-\d\d)\s*$', 1) AS date) AS obs_day,
           {", ".join(f"{number(name)} AS {name}" for name in WEATHER_MEASURES)}
    FROM weather_days
)"""
