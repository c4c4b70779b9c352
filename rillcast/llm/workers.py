"""Run NumPy code on executors over size-limited Arrow batches."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillcast.session import new_workspace_path
from rillcast.storage.filesystem import FileSystem

# Limits Python worker memory, since the vectorized code uses tens of bytes per byte of input text.
BATCH_BYTES = 2 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    # A package loaded from an archive was submitted with --py-files, so the executors already have it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = f"{new_workspace_path(spark, package.name)}.zip"
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def bounded_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield slices of about ``max_size`` string bytes or list elements, without splitting individual values."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = (
            int(
                np.searchsorted(
                    end_offsets, (end_offsets[start - 1] if start else 0) + max_size
                )
            )
            + 1
        )
        yield slice(start, stop)
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size_col: str,
    max_size: int = BATCH_BYTES,
) -> DataFrame:
    """Map each Arrow batch to the columns returned by ``func``, splitting batches by the size of ``size_col``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch[size_col], max_size):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_size: int = BATCH_BYTES,
    cheap: bool = False,
) -> Callable[[Column | str], Column]:
    """Wrap a function over string or list arrays as an Arrow UDF.

    The optimizer may inline a ``cheap`` UDF into every expression that uses its result, and several can share a Python
    worker. Other UDFs are marked nondeterministic, so each is evaluated once per row in its own worker.
    """
    prepare_workers(spark)

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in bounded_slices(values, max_size)]
        )

    udf = F.arrow_udf(run, result_type)
    return udf if cheap else udf.asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for per-record work such as file I/O."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
