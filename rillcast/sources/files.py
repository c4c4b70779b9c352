"""Text and CSV file sources. Each file is read once, so it must be complete when it lands in a watched directory."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rillcast.functions.columns import quoted
from rillcast.session import get_shuffle_partition_count

Reader = DataFrameReader | DataStreamReader


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


# Daily weather file layout: date, maximum, minimum and mean temperature, precipitation, snowfall, and
# cooling, heating and growing degree days.
WEATHER_MEASURES = (
    "tmax_f",
    "tmin_f",
    "tmean_f",
    "prcp_in",
    "snow_in",
    "cdd",
    "hdd",
    "gdd",
)
WEATHER_COLUMNS = ("obs_date", *WEATHER_MEASURES)
WEATHER_SCHEMA = build_string_schema(WEATHER_COLUMNS)

SOURCE_FILE = "source_file"

# By default, Spark silently skips files last modified over a week before the newest one it has seen.
MAX_FILE_AGE = "36500d"

# Limit each micro-batch to this many bytes per shuffle task, so long runs checkpoint incrementally and the
# data cached or shuffled per micro-batch does not grow with the backlog.
TRIGGER_BYTES_PER_TASK = 256 * 2**20

SUBFOLDERS = {"recursiveFileLookup": True}

# RFC 4180 quoting with no whitespace trimming. Nulls are empty fields and empty strings are a pair of quotes. The
# header ensures a file never starts with a data value, from which readers would strip a leading byte order mark.
ARCHIVE_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_stream_options(
    spark: SparkSession,
    overrides: Mapping | None = None,
    bytes_per_task: int | None = TRIGGER_BYTES_PER_TASK,
) -> dict:
    """Return file stream options that accept files of any age and limit the micro-batch size.

    Set ``bytes_per_task`` to None to disable the size limit. ``overrides`` take precedence over the defaults.
    Spark tracks the name of every file newer than ``maxFileAge``, so long-running streams should override it
    with the maximum age a file can have on arrival.
    """
    options = {"maxFileAge": MAX_FILE_AGE, **(overrides or {})}
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            (
                bytes_per_task * get_shuffle_partition_count(spark)
                if bytes_per_task
                else 2**62
            ),
        )
    return options


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream each line of the files under ``path`` as ``value``, without its line terminator."""
    return spark.readStream.options(
        **build_stream_options(spark, SUBFOLDERS | options)
    ).text(path)


def _read_csv(
    reader: Reader, path: str, schema: str, header: bool, options: dict
) -> DataFrame:
    df = (
        reader.schema(schema)
        .options(header=header, escape='"', **(SUBFOLDERS | options))
        .csv(path)
    )
    return df.selectExpr("*", f"_metadata.file_path AS {SOURCE_FILE}")


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = True, **options
) -> DataFrame:
    """Read the CSV files under ``path`` and add a ``source_file`` column.

    Fields map to ``schema`` by position, regardless of header names. Short rows are padded with nulls, extra
    fields are dropped and blank lines are skipped.
    """
    return _read_csv(spark.read, path, schema, header, options)


def read_csv_stream(
    spark: SparkSession, path: str, schema: str, header: bool = True, **options
) -> DataFrame:
    """Stream CSV files as they arrive under ``path``, with the same parsing rules as :func:`read_csv`."""
    return _read_csv(
        spark.readStream, path, schema, header, build_stream_options(spark, options)
    )


def read_csv_archive(reader: Reader, path: str, schema: str) -> DataFrame:
    """Read exactly the rows committed by ``write_csv_stream``, using ``spark.read`` or ``spark.readStream``."""
    # Spark reads any field equal to nullValue as null, quoted or not. A sentinel that matches no field
    # preserves quoted empty strings, while unquoted empty fields are still read as null.
    return (
        reader.schema(schema)
        .options(**ARCHIVE_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )
