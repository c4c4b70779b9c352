"""Row-by-row writers for sinks that have no Spark connector."""

import sys
import uuid
from typing import Protocol

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillcast.storage.filesystem import FileSystem

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RowWriter(Protocol):
    """Interface for a custom ``foreach`` sink. Each partition of each micro-batch gets its own copy."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        """Prepare to write a partition of micro-batch ``epoch_id``. Return False to skip its rows."""

    def process(self, row: Row) -> None:
        """Write one row. An exception fails the micro-batch."""

    def close(self, error: Exception | None) -> None:
        """Finalize the partition. ``error`` is the exception raised by ``process``, if any."""


class PartitionWriter:
    """Writes a partition to one Parquet file, which is committed only if all of its rows were written.

    ``target`` is a URI that pyarrow can open on the executors.
    """

    _BUFFERED_ROWS = 8192

    def __init__(self, target: str, run: int, schema: pa.Schema):
        self.target = target
        self.run = run
        self.schema = schema

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, root = arrow_fs.FileSystem.from_uri(self.target)
        epoch_dir = f"{root}/run={self.run}/epoch_id={epoch_id}"
        self._files.create_dir(epoch_dir)
        self._draft, self._final = (
            f"{epoch_dir}/.{uuid.uuid4().hex}",
            f"{epoch_dir}/slice-{partition_id}.parquet",
        )
        self._parquet = pq.ParquetWriter(
            self._draft, self.schema, filesystem=self._files
        )
        self._rows, self._sent = [], 0
        return True

    def process(self, row: Row) -> None:
        self._rows.append(row)
        self._sent += 1
        if len(self._rows) == self._BUFFERED_ROWS:
            self._flush()

    def close(self, error: Exception | None) -> None:
        with self._parquet:
            if error is None and self._rows:
                self._flush()
        # A duplicate task attempt that Spark cancels ends early without an error, so also compare row counts.
        if error is None and self._sent > self._rows_stored():
            self._files.move(self._draft, self._final)
        else:
            self._files.delete_file(self._draft)

    def _rows_stored(self) -> int:
        if not self._files.get_file_info(self._final).is_file:
            return -1
        return pq.read_metadata(self._final, filesystem=self._files).num_rows

    def _flush(self) -> None:
        columns = [
            self._column(values, data_type)
            for values, data_type in zip(zip(*self._rows), self.schema.types)
        ]
        self._parquet.write_table(pa.table(columns, schema=self.schema))
        self._rows = []

    @staticmethod
    def _column(values: tuple, data_type: pa.DataType) -> pa.Array:
        if pa.types.is_timestamp(data_type) and data_type.tz:
            # Spark passes timestamps as naive datetimes in the system time zone.
            values = [value and value.astimezone() for value in values]
        return pa.array(values, data_type)


class ExactlyOnceFolder:
    """An output directory for :class:`PartitionWriter` with exactly-once semantics.

    A retried micro-batch may be partitioned differently from the failed attempt. Each job run therefore writes
    to its own directory, and each micro-batch is read from the latest run that attempted it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystem(spark, path)

    def new_writer(self) -> PartitionWriter:
        """Create the directory for a new job run and return its writer."""
        run = max(self._runs(), default=-1) + 1
        self._files.make_folder(f"{self._path}/run={run}")
        return PartitionWriter(
            self._files.uri(self._path), run, to_arrow_schema(self._schema)
        )

    def read(self) -> DataFrame:
        """Read the latest attempt of each micro-batch, with its ``epoch_id``. The last may still be in progress."""
        run_dirs = [f"{self._path}/run={run}" for run in self._runs()]
        latest_epoch_dirs = {
            epoch: f"{run_dir}/{epoch}"
            for run_dir in run_dirs
            for epoch in self._files.names(run_dir)
        }
        schema = StructType(list(self._schema)).add("epoch_id", "long")
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*latest_epoch_dirs.values()).select(*schema.names)

    def _runs(self) -> list[int]:
        return sorted(
            int(name.removeprefix("run=")) for name in self._files.names(self._path)
        )
