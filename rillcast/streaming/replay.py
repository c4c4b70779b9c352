"""Replay captured input to a streaming job, unchanged and in its original arrival batches.

A replay stages its rows once in a workspace, partitioned by an integer ``arrival`` ID. Delivering an arrival batch
moves its partition into the job's source directory, where it is read in micro-batches of bounded size. The staged
copy is deleted when the ``with`` block exits.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial
from itertools import islice
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillcast.session import (
    session_defaults,
    get_shuffle_partition_count,
    new_workspace_path,
)
from rillcast.sources.files import (
    SOURCE_FILE,
    SUBFOLDERS,
    TRIGGER_BYTES_PER_TASK,
    build_stream_options,
)
from rillcast.sources.topics import FolderTopic
from rillcast.storage.commits import CommitFolder
from rillcast.streaming.jobs import AVAILABLE_NOW, NO_DELAY_TRIGGER, Job, Trigger

_ARRIVAL_COLUMN = "arrival"

# Listing local directories on the driver is cheaper than launching a Spark job for it.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"
}


def assign_arrivals_by_cutoffs(time: str, *cutoffs: datetime) -> Column:
    """Assign zero-based arrival IDs, starting a new batch at each cutoff timestamp."""
    return sum((F.col(time) >= F.lit(cutoff)).cast("int") for cutoff in cutoffs)


def assign_arrivals_by_equal_intervals(
    df: DataFrame, time: str, num_intervals: int
) -> Column:
    """Assign zero-based arrival IDs by splitting the time range of ``df`` into ``num_intervals`` equal intervals."""
    min_micros, max_micros = df.selectExpr(
        f"unix_micros(min({time}))", f"unix_micros(max({time}))"
    ).first()
    if min_micros is None:
        return F.lit(0)
    return F.expr(
        f"(unix_micros({time}) - {min_micros}L) div {(max_micros - min_micros) // num_intervals + 1}L"
    )


class Replay(ABC):
    """Base class that stages rows and delivers them in batches to the directory ``path``."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        root = new_workspace_path(self.spark, "replay")
        self._waiting = f"{root}/waiting"
        self.path = f"{root}/delivered"
        self._delivered = CommitFolder(self.spark, self.path)
        self._files = self._delivered.files
        self._files.make_folder(self.path)
        self._stage(rows)
        self.arrivals = sorted(
            int(name.removeprefix(f"{_ARRIVAL_COLUMN}="))
            for name in self._files.names(self._waiting)
        )
        self._on_exit = ExitStack()
        self._on_exit.callback(self._files.remove, root)
        if self._files.is_local:
            self._on_exit.enter_context(
                session_defaults(self.spark, _DRIVER_LISTING_CONF)
            )

    @abstractmethod
    def _stage(self, rows: DataFrame) -> None:
        """Write the rows to the staging directory, partitioned by arrival ID."""

    @abstractmethod
    def _write_nothing(self, path: str) -> None:
        """Write a file with no rows."""

    def deliver(self, arrival_id: int) -> None:
        """Publish one arrival batch atomically. An empty batch still triggers a micro-batch."""
        staged_path = f"{self._waiting}/{_ARRIVAL_COLUMN}={arrival_id}"
        if arrival_id in self.arrivals:
            self._delivered.add(lambda path: self._files.rename(staged_path, path))
        else:
            self._delivered.add(self._write_nothing)

    def run(
        self,
        start_job: Callable[[Trigger], Job],
        arrival_ids: Sequence[int] | None = None,
    ) -> None:
        """Start a job, deliver the batches in ``arrival_ids`` (all by default) one at a time, then stop the job."""
        first_id, *remaining_ids = arrival_ids or self.arrivals or [0]
        self.deliver(first_id)
        if not remaining_ids:
            start_job(AVAILABLE_NOW).wait()
            return
        with start_job(NO_DELAY_TRIGGER) as job:
            job.catch_up()
            for arrival_id in remaining_ids:
                self.deliver(arrival_id)
                job.catch_up()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._on_exit.close()


class TableReplay(Replay):
    """Replays ``columns`` of a table (all by default) as Parquet files.

    A large arrival batch spans several micro-batches, in no guaranteed order. Set ``bytes_per_task`` to None to
    process each arrival batch in exactly one micro-batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: Column,
        columns: Sequence[str] = ("*",),
        bytes_per_task: int | None = TRIGGER_BYTES_PER_TASK,
    ):
        self._nothing = rows.select(*columns).limit(0)
        self._options = build_stream_options(
            rows.sparkSession, SUBFOLDERS, bytes_per_task
        )
        super().__init__(rows.select(*columns, arrival_col.alias(_ARRIVAL_COLUMN)))

    def stream(self) -> DataFrame:
        """Read the delivered files as a streaming DataFrame."""
        return (
            self.spark.readStream.schema(self._nothing.schema)
            .options(**self._options)
            .parquet(self.path)
        )

    def topic(self) -> FolderTopic:
        """Expose the delivered files as a topic. The table must have the message envelope schema."""
        return FolderTopic(self.spark, self.path, options=self._options)

    def _stage(self, rows: DataFrame) -> None:
        rows.write.partitionBy(_ARRIVAL_COLUMN).parquet(self._waiting)

    def _write_nothing(self, path: str) -> None:
        self._nothing.write.parquet(path)


class FileReplay(Replay):
    """Replays a table of ``file_id``, ``line_no`` and ``line_text`` as the text files it was captured from.

    Files longer than ``lines_per_part`` lines are split into parts so they can be written in parallel. With
    ``header``, every part starts with the file's header (its first non-blank line).
    """

    def __init__(
        self,
        lines: DataFrame,
        arrival_col: Column | None = None,
        header: bool = False,
        lines_per_part: int = 100_000,
    ):
        arrival_col = F.lit(0) if arrival_col is None else arrival_col
        part_index = F.floor(F.col("line_no") / lines_per_part)
        lines = lines.select(
            arrival_col.alias(_ARRIVAL_COLUMN),
            "file_id",
            part_index.alias("part"),
            "line_no",
            "line_text",
        )
        if header and not lines.filter("part != 0").isEmpty():
            lines = lines.unionByName(self._repeated_headers(lines))
        super().__init__(lines)

    @staticmethod
    def file_id() -> Column:
        """Extract the captured file's ID from a row's ``source_file`` path."""
        return (
            F.regexp_extract(SOURCE_FILE, r"/file=(-?\d+)_[^/]+/[^/]+\z", 1)
            .cast("bigint")
            .alias("file_id")
        )

    @staticmethod
    def _repeated_headers(lines: DataFrame) -> DataFrame:
        non_blank_df = lines.filter(r"line_text RLIKE r'[^\x00-\x20]'")
        first_lines_df = non_blank_df.groupBy(_ARRIVAL_COLUMN, "file_id", "part").agg(
            F.expr("min(struct(line_no, line_text)) AS first")
        )
        with_header_df = first_lines_df.withColumn(
            "header", F.min("first").over(Window.partitionBy("file_id"))
        )
        return with_header_df.filter("header != first").select(
            _ARRIVAL_COLUMN, "file_id", "part", "header.*"
        )

    def _stage(self, rows: DataFrame) -> None:
        # Readers strip a file's leading byte order mark (BOM), so prepend a second one to preserve the original.
        is_first_line = (
            F.row_number().over(
                Window.partitionBy(_ARRIVAL_COLUMN, "file").orderBy("line_no")
            )
            == 1
        )
        extra_bom = F.when(
            is_first_line & F.col("line_text").startswith("\ufeff"), "\ufeff"
        )
        with_file_df = rows.withColumn("file", F.expr("file_id || '_' || part"))
        # File count dominates the write cost. Repartition explicitly, or AQE would give all small files to one task.
        with_file_df = with_file_df.repartition(
            get_shuffle_partition_count(self.spark), _ARRIVAL_COLUMN, "file"
        )
        with_bom_df = with_file_df.withColumn(
            "line_text", F.concat_ws("", extra_bom, "line_text")
        )
        sorted_df = with_bom_df.sortWithinPartitions(
            _ARRIVAL_COLUMN, "file", "line_no"
        ).select(_ARRIVAL_COLUMN, "file", "line_text")
        sorted_df.write.partitionBy(_ARRIVAL_COLUMN, "file").text(self._waiting)

    def _write_nothing(self, path: str) -> None:
        self.spark.range(0, numPartitions=1).selectExpr("string(id)").write.text(path)


def replay_in_order(
    rows: DataFrame,
    start_job: Callable[[DataFrame, str, Trigger], Job],
    runs: Sequence[int] = (3,),
    time: str = "msg_time",
    **options,
) -> None:
    """Replay a table in order of ``time`` to a job that takes a stream, a checkpoint and a trigger.

    ``runs`` gives the number of arrival batches per run. The job is restarted from its checkpoint between runs.
    ``options`` are passed to :class:`TableReplay`.
    """
    checkpoint = new_workspace_path(rows.sparkSession, "checkpoint")
    arrival_ids = iter(range(sum(runs)))
    with TableReplay(
        rows, assign_arrivals_by_equal_intervals(rows, time, sum(runs)), **options
    ) as replay:
        for num_arrivals in runs:
            replay.run(
                partial(start_job, replay.stream(), checkpoint),
                list(islice(arrival_ids, num_arrivals)),
            )
