"""Parquet tables that support streaming appends and upserts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillcast.storage.commits import COMMIT_COLUMN, CommitFolder, Delivery

MergeFunction = Callable[[DataFrame], DataFrame]

# A row count, or a callable that returns it after the rows have been written.
RowCount = int | Callable[[], int]


def keep_latest_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row from the latest commit for each key. Null keys are treated as equal."""
    value_columns = [name for name in df.columns if name not in (*keys, COMMIT_COLUMN)]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), COMMIT_COLUMN).alias("newest")
    )
    return latest_df.select(*keys, "newest.*")


class _TableSegment(NamedTuple):
    """A commit in the table's current snapshot, and its size in bytes."""

    number: int
    size: int


class Table:
    """A merge-on-read table whose write cost scales with the size of the change, not the size of the table.

    Each :meth:`merge` stores only its changes. ``merge_fn`` merges the rows of several commits into the table's
    contents; it must be associative, and receives each row's commit number in the ``commit`` column. Without it,
    rows are appended. Once a read would span more than ``max_commits`` commits, the smaller ones are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFunction | None = None,
        max_commits: int = 16,
    ):
        self._spark = spark
        self._commits = CommitFolder(spark, path)
        self._combine = merge_fn
        self._max_commits = max_commits

    def merge(
        self,
        changes: DataFrame,
        delivery: Delivery | None = None,
        expect_rows: RowCount | None = None,
    ) -> bool:
        """Commit a pre-merged batch of ``changes``. Return False if ``delivery`` has already been committed.

        If ``expect_rows`` is set, the written files are committed only if their row count matches it.
        """
        if not self._write(changes, self._live(), delivery, expect_rows):
            return False
        if len(self._live()) > self._max_commits:
            self._fold()
        return True

    def exists(self) -> bool:
        """Return whether the directory contains a table in this format."""
        latest = self._commits.latest()
        return latest is not None and "earlier" in latest.facts

    def read(self) -> DataFrame:
        """Return the table as of its latest commit."""
        segments = self._live()
        if not segments:
            raise FileNotFoundError(f"nothing has been written to {self._commits.root}")
        return self._read(segments)

    def _live(self) -> list[_TableSegment]:
        latest = self._commits.latest()
        if latest is None:
            return []
        return [
            *map(_TableSegment._make, latest.facts["earlier"]),
            _TableSegment(latest.number, latest.facts["size"]),
        ]

    def _read(self, segments: list[_TableSegment]) -> DataFrame:
        schema = StructType.fromJson(self._commits.latest().facts["schema"])
        paths = [self._commits.path(segment.number) for segment in segments]
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._commits.root)
            .parquet(*paths)
        )
        if self._combine and len(segments) > 1:
            df = self._combine(df)
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        base_segments: list[_TableSegment],
        delivery: Delivery | None = None,
        expect_rows: RowCount | None = None,
    ) -> bool:
        def write_segment(path: str) -> dict:
            df.write.parquet(path)
            if expect_rows is not None:
                expected_count = expect_rows() if callable(expect_rows) else expect_rows
                written_count = (
                    df.sparkSession.read.schema(df.schema).parquet(path).count()
                )
                if written_count != expected_count:
                    raise RuntimeError(
                        f"{self._commits.root} was to get {expected_count} rows, not {written_count}"
                    )
            return {
                "schema": df.schema.jsonValue(),
                "size": self._commits.files.size(path),
                "earlier": base_segments,
            }

        return self._commits.add(write_segment, delivery) is not None

    def _fold(self) -> None:
        """Compact the latest commits into one, skipping leading commits larger than all later ones combined."""
        segments = self._live()
        sizes = [segment.size for segment in segments]
        start_index = next(
            (i for i in range(len(segments) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(segments) - 2,
        )
        # Commits replaced by the previous compaction have been obsolete for a full cycle, so no reader needs them.
        self._commits.discard_own(keep={segment.number for segment in segments})
        self._write(self._read(segments[start_index:]), segments[:start_index])
