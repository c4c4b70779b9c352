"""Test file stream guarantees: no data loss, bounded micro-batches and atomic publishing."""

import os
import time
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rillcast.operators.counting import with_event_time
from rillcast.operators.parsing import parse_events
from rillcast.sources.captures import stream_table
from rillcast.sources.files import read_csv_stream, read_lines, build_stream_options
from rillcast.sources.topics import EARLIEST, FolderTopic, open_topic, read_topic
from rillcast.storage.commits import Delivery
from rillcast.storage.filesystem import FileSystem
from rillcast.streaming.archive import archive_events, compact_archive, read_compacted
from rillcast.streaming.jobs import JobFailed
from rillcast.streaming.live.counts import append_closed_windows
from rillcast.streaming.replay import replay_in_order
from rillcast.streaming.sinks import append_events, materialize_stream, write_batches
from rillcast.streaming.snapshots import read_latest_snapshot, publish_snapshot
from tests.builders import at, frame, records, send
from tests.compare import assert_rows_equal, collect_rows

STREAMS = {
    "topic": (
        "parquet",
        lambda spark, folder: read_topic(open_topic(spark, str(folder)), EARLIEST),
    ),
    "table": (
        "parquet",
        lambda spark, folder: stream_table(spark, str(folder.parent), folder.stem),
    ),
    "lines": ("text", lambda spark, folder: read_lines(spark, str(folder))),
    "csv": (
        "text",
        lambda spark, folder: read_csv_stream(
            spark, str(folder), "topic string", header=False
        ),
    ),
}


@pytest.mark.parametrize("kind", STREAMS)
def test_reads_files_regardless_of_modification_time(spark, tmp_path, kind):
    file_format, read_stream = STREAMS[kind]
    folder = tmp_path / "feed.parquet"
    for days_ago in (0, 10):
        existing_files = set(folder.glob("*"))
        records(spark, ["line"]).select("topic").write.save(
            str(folder), file_format, "append"
        )
        for path in set(folder.glob("*")) - existing_files:
            os.utime(path, (time.time() - days_ago * 86_400,) * 2)
        append_events(
            read_stream(spark, folder), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        ).wait()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_max_files_per_trigger_replaces_default_byte_limit(spark):
    assert "maxBytesPerTrigger" in build_stream_options(spark)
    assert "maxBytesPerTrigger" not in build_stream_options(
        spark, {"maxFilesPerTrigger": 5}
    )


def test_csv_stream_skips_blank_lines_before_and_after_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\t\nday,snow\n1,2\n \t\n3,4\n")
    df = materialize_stream(
        read_csv_stream(spark, str(tmp_path), "day string, snow string").drop(
            "source_file"
        )
    )
    assert_rows_equal(df, [("1", "2"), ("3", "4")])


@pytest.mark.parametrize(("bytes_per_task", "triggers"), [(1, 4), (None, 2)])
def test_splitting_large_input_across_triggers_preserves_rows(
    spark, bytes_per_task, triggers
):
    batches = []

    def start_query(stream, checkpoint, trigger):
        return write_batches(
            stream,
            lambda batch, _: not batches.append(collect_rows(batch)),
            "append",
            checkpoint,
            trigger,
        )

    df = spark.range(40, numPartitions=4).withColumn(
        "msg_time", F.timestamp_seconds("id")
    )
    replay_in_order(
        df, start_query, runs=[2], columns=["id"], bytes_per_task=bytes_per_task
    )
    assert len(batches) == triggers and sorted(sum(batches, [])) == [
        (n,) for n in range(40)
    ]


def test_partial_publish_keeps_previous_snapshot_visible(spark, tmp_path):
    class LossyTopic(FolderTopic):
        def send(self, messages, order, delivery):
            return super().send(messages.orderBy("value").limit(1), order, None)

    def publish_and_read(topic, batch_id: int) -> list[str]:
        counts_df = frame(
            spark, [("Door", batch_id), ("Heat", batch_id)], "type string, total bigint"
        )
        publish_snapshot(counts_df, ["type"], topic, Delivery("job", batch_id))
        return sorted(row.value for row in read_latest_snapshot(topic).collect())

    reliable = FolderTopic(spark, str(tmp_path))
    lossy = LossyTopic(spark, str(tmp_path))
    assert (
        publish_and_read(reliable, 1)
        == publish_and_read(lossy, 2)
        == publish_and_read(lossy, 2)
        == ["Door:1", "Heat:1"]
    )
    assert publish_and_read(reliable, 2) == ["Door:2", "Heat:2"]


def test_late_events_merge_into_day_partition_after_interrupted_swap(spark, tmp_path):
    feed = open_topic(spark, f"{tmp_path}/feed")
    archive_path = f"{tmp_path}/archive"
    table_path = f"{tmp_path}/table"
    original_rename = FileSystem.rename

    def fail_partition_swap(fs, source: str, target: str) -> None:
        if target.startswith(f"{table_path}/event_day="):
            raise ConnectionError("made-up outage")
        original_rename(fs, source, target)

    def ingest_and_compact(*day_offsets: int) -> set[Path]:
        if day_offsets:
            send(feed, *(f"1,{at(days=offset)},Door,a" for offset in day_offsets))
            archive_events(feed, archive_path, f"{tmp_path}/checkpoint").wait()
        compact_archive(spark, archive_path, table_path).wait()
        return set(Path(table_path).glob("[!_]*/*.parquet"))

    initial_files = ingest_and_compact(0, 1)
    with patch.object(FileSystem, "rename", fail_partition_swap), pytest.raises(
        JobFailed
    ):
        ingest_and_compact(0)
    final_files = ingest_and_compact()
    assert sorted(path.parent.name for path in final_files) == [
        "event_day=2025-03-01",
        "event_day=2025-03-02",
    ]
    assert [path.parent.name for path in initial_files & final_files] == [
        "event_day=2025-03-02"
    ]
    assert_rows_equal(
        read_compacted(spark, table_path).select("date_time"),
        [(at(),), (at(),), (at(days=1),)],
    )


def test_initial_watermark_does_not_drop_pre_epoch_event(spark, tmp_path):
    feed = open_topic(spark, f"{tmp_path}/feed")
    send(feed, "1,1969-07-20 20:17:40,Door", f"1,{at()},Door")
    append_closed_windows(
        read_topic(feed, EARLIEST), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).wait()
    window = datetime(1969, 7, 20, 20, 10), datetime(1969, 7, 20, 20, 20)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(*window, "Door", 1)])


@pytest.mark.parametrize(
    "value",
    ["TIMESTAMP_NTZ '2025-03-01 00:00:00'", "DATE '2025-03-01'", "'2025-3-1 0:0:0'"],
)
def test_watermark_column_is_cast_to_timestamp(spark, value):
    df = with_event_time(spark.sql(f"SELECT {value} AS ts"), "ts")
    assert df.dtypes == [("ts", "timestamp")] and collect_rows(df) == [(at(),)]


def test_time_field_name_is_configurable(spark):
    assert_rows_equal(
        parse_events(records(spark, [f"{at()},7"]), ["seen", "id"], time_field="seen"),
        [(at(), "7")],
    )
