"""The CSV archive of sensor events, and its compaction into a columnar table."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.times import to_utc_date
from rillcast.operators.parsing import EVENT_FIELDS, EVENT_SCHEMA, parse_events
from rillcast.session import cached, footer_counts
from rillcast.sources.files import read_csv_archive, build_stream_options
from rillcast.sources.topics import EARLIEST, StartingOffsets, Topic, read_topic
from rillcast.storage.commits import CommitFolder, Delivery
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import write_batches, write_csv_stream


def archive_events(
    source: Topic,
    archive_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    starting_offsets: StartingOffsets = EARLIEST,
) -> Job:
    """Append every event from a topic to CSV files, partitioned by UTC arrival date."""
    records = read_topic(
        source, starting_offsets, fail_on_data_loss=False, checkpoint=checkpoint
    )
    events = parse_events(
        records.withColumn("arrival_day", to_utc_date("msg_time")), keep=["arrival_day"]
    )
    return write_csv_stream(
        events, archive_path, checkpoint, trigger, partition_by=["arrival_day"]
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived events."""
    return read_csv_archive(spark.read, archive_path, EVENT_SCHEMA).select(
        *EVENT_FIELDS
    )


def _write_daily_partitions(events: DataFrame, path: str) -> dict:
    """Write a micro-batch of events partitioned by day, and verify that the output row count matches the input."""
    spark = events.sparkSession
    observation = Observation()
    observed_df = events.observe(observation, F.expr("count(*) AS events"))
    # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
    observed_df.hint("rebalance", "event_day").write.partitionBy("event_day").parquet(
        path
    )
    with footer_counts(spark):
        written_count = read_compacted(spark, path).count()
    # Pre-shuffle metrics double-count retried tasks and are missing for empty input, so fall back to count().
    if not written_count or written_count != observation.get["events"]:
        expected_count = events.count()
        if written_count != expected_count:
            raise RuntimeError(
                f"compaction stored {written_count} of {expected_count} events"
            )
    return {"events": written_count}


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Compact the archive's small files into a Parquet table partitioned by UTC event date.

    Each run processes only the files added since the last, so reruns are idempotent. Affected partitions are
    rewritten and their row count verified before they are swapped in. A partition is briefly missing during its swap,
    and an interrupted swap is completed by the next run. The archive is not modified. Replaced partitions remain
    under ``_compactions``, in ``_replaced`` directories that are safe to delete.
    """
    commits = CommitFolder(spark, f"{table_path}/_compactions")
    fs = commits.files

    def rewrite_partitions(events: DataFrame, path: str) -> dict:
        if not fs.names(table_path):
            return _write_daily_partitions(events, path)
        # Only this branch needs caching: it also scans the events to find the existing partitions to union with.
        with cached(events):
            day_col = F.col("event_day").cast("string")
            batch_days = [
                day
                for (day,) in events.select("event_day")
                .distinct()
                .select(day_col)
                .collect()
            ]
            affected = day_col.isin([day for day in batch_days if day]) | (
                day_col.isNull() & F.lit(None in batch_days)
            )
            return _write_daily_partitions(
                events.unionByName(read_compacted(spark, table_path).filter(affected)),
                path,
            )

    def swap_partitions() -> None:
        if latest := commits.latest():
            for partition in fs.names(latest.path):
                if fs.exists(f"{table_path}/{partition}"):
                    fs.make_folder(f"{latest.path}/_replaced")
                    fs.rename(
                        f"{table_path}/{partition}",
                        f"{latest.path}/_replaced/{partition}",
                    )
                fs.rename(f"{latest.path}/{partition}", f"{table_path}/{partition}")

    def compact_batch(events: DataFrame, write_id: Delivery) -> bool:
        commit = commits.add(partial(rewrite_partitions, events), write_id)
        swap_partitions()
        return commit is not None

    reader = spark.readStream.options(**build_stream_options(spark))
    archive_stream = read_csv_archive(
        reader, archive_path, f"{EVENT_SCHEMA}, arrival_day date"
    )
    dated_events = archive_stream.select(
        *EVENT_FIELDS, to_utc_date("date_time").alias("event_day")
    )
    return write_batches(
        dated_events, compact_batch, "append", f"{table_path}/_checkpoint", trigger
    )


def read_compacted(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a compacted table. Filtering on ``event_day`` enables partition pruning."""
    return spark.read.schema(f"{EVENT_SCHEMA}, event_day date").parquet(table_path)
