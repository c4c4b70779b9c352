"""Readers for a data directory of Parquet tables, each a file or directory named ``NAME.parquet``.

Topics are captured as tables of message envelopes, and watched directories as tables with one row per line.
"""

from pyspark.sql import DataFrame, SparkSession

from rillcast.sources.files import (
    SUBFOLDERS,
    TRIGGER_BYTES_PER_TASK,
    build_stream_options,
)
from rillcast.sources.topics import EARLIEST, FolderTopic, read_topic


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _get_capture_stream_options(spark: SparkSession) -> dict:
    return build_stream_options(spark, SUBFOLDERS, TRIGGER_BYTES_PER_TASK)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame without copying its files."""
    reader = spark.readStream.schema(load_table(spark, data_dir, name).schema)
    return reader.options(**_get_capture_stream_options(spark)).parquet(
        _path(data_dir, name)
    )


def open_captured_topic(
    spark: SparkSession, data_dir: str, name: str, topic: str | None = None
) -> FolderTopic:
    """Open a table of message envelopes for reading, optionally filtered to a single ``topic``."""
    capture = FolderTopic(
        spark, _path(data_dir, name), topic, _get_capture_stream_options(spark)
    )
    if not capture.commits.files.exists(capture.commits.root):
        raise FileNotFoundError(capture.commits.root)
    return capture


def stream_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table of message envelopes from its earliest offsets."""
    return read_topic(open_captured_topic(spark, data_dir, name), EARLIEST)
