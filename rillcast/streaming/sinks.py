"""Streaming sinks. Each takes a checkpoint directory and resumes from it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rillcast.functions.columns import ColumnOrName
from rillcast.operators.parsing import ISO_TIMESTAMP_OPTIONS
from rillcast.session import cached, new_workspace_path
from rillcast.sources.files import ARCHIVE_CSV_OPTIONS
from rillcast.sources.topics import Topic, publish_keyed
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger, start_query
from rillcast.streaming.writers import RowWriter

# Multiline CSV files are not splittable, so cap their size to bound the work of a single read task.
_ROWS_PER_CSV_FILE = 1_000_000


def write_batches(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, Delivery], bool],
    output_mode: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    large_state: bool = False,
) -> Job:
    """Pass each micro-batch to ``batch_handler`` with a write ID that is stable across retries.

    ``batch_handler`` returns False if it did not consume the batch. The batch is then written to the noop sink,
    because a stateful query only commits its state when its rows are consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not batch_handler(batch_df, Delivery(query_id or checkpoint, batch_id)):
            batch_df.write.format("noop").mode("append").save()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(df.sparkSession, writer, checkpoint, trigger, large_state)


def write_topic(
    df: DataFrame,
    value: ColumnOrName,
    target: Topic,
    output_mode: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    key: ColumnOrName | None = None,
    order: Sequence[str] = (),
) -> Job:
    """Publish each row as a message. A failed send fails the micro-batch."""

    def publish_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        return publish_keyed(
            batch_df, key, value, target, order=order, delivery=write_id
        )

    return write_batches(df, publish_batch, output_mode, checkpoint, trigger)


def write_console(
    df: DataFrame,
    output_mode: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    transcript: Table | None = None,
    rows: int = 20,
) -> Job:
    """Print the first ``rows`` rows of each micro-batch.

    The full batch is appended exactly once to ``transcript`` if given; otherwise its row count is printed.
    Spark's built-in console sink collects the whole batch to the driver. This sink fetches only the rows it shows.
    """

    def show_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        with cached(batch_df):
            print(
                f"Trigger {write_id.number}"
                + ("" if transcript else f": {batch_df.count()} rows")
            )
            batch_df.show(rows, truncate=40)
            return transcript.merge(batch_df, write_id) if transcript else True

    return write_batches(df, show_batch, output_mode, checkpoint, trigger)


def append_events(
    df: DataFrame, path: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> Job:
    """Append each row exactly once to a Parquet directory."""
    return start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        trigger,
    )


def materialize_stream(df: DataFrame) -> DataFrame:
    """Process all available input, write the output to a workspace, and return it as a batch DataFrame."""
    workspace_dir = new_workspace_path(df.sparkSession, "drained")
    append_events(df, f"{workspace_dir}/rows", f"{workspace_dir}/checkpoint").wait()
    return df.sparkSession.read.schema(df.schema).parquet(f"{workspace_dir}/rows")


def write_csv_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    partition_by: Sequence[str] = (),
) -> Job:
    """Append each row exactly once to a CSV directory, using options that round-trip losslessly."""
    writer = df.writeStream.format("csv").options(
        path=path, maxRecordsPerFile=_ROWS_PER_CSV_FILE
    )
    writer = writer.options(**ARCHIVE_CSV_OPTIONS, **ISO_TIMESTAMP_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_query(df.sparkSession, writer, checkpoint, trigger)


def write_foreach(
    df: DataFrame,
    writer: RowWriter,
    output_mode: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Write each row through ``writer`` on the executors, with at-least-once semantics."""
    return start_query(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreach(writer),
        checkpoint,
        trigger,
    )
