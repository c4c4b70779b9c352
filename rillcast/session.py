"""Helpers for configuring the Spark session and allocating shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_session(
    app_name: str = "rillcast", master: str | None = None
) -> SparkSession:
    """Return a session with the time zone set to UTC. Resource sizing is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size, such as those in stateful streaming."""
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to any session config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def reducer_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one reduce task per core for RDD shuffles, unless the user has configured the parallelism.

    Without an explicit ``spark.default.parallelism``, Spark starts as many reduce tasks as there were map tasks.
    """
    key = "spark.default.parallelism"
    sc = spark.sparkContext
    # RDDs read the SparkContext config, not the session config.
    conf = sc._jsc.sc().conf()
    was_unset = not conf.contains(key)
    if was_unset:
        conf.set(key, str(sc.defaultParallelism))
    try:
        yield
    finally:
        if was_unset:
            conf.remove(key)


@contextmanager
def footer_counts(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable aggregate pushdown so that row counts are read from Parquet footers.

    This requires the V2 reader, which has no ``_metadata`` column, so pass a session that no other job uses,
    such as a micro-batch's session.
    """
    settings = {
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.sources.useV1SourceList": "",
    }
    with session_defaults(spark, settings):
        yield


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a batch DataFrame for the duration of a ``with`` block."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillcast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a workspace so that it is computed once and survives executor loss."""
    return write_and_read_parquet(df, new_workspace_path(df.sparkSession, prefix))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
