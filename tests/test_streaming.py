"""Tests for streaming jobs across micro-batches, failures and restarts, using synthetic sensor data."""

import os

import pytest
from pyspark.sql import functions as F

from rillcast.operators.parsing import decode_key_value, parse_events, parse_json_events
from rillcast.sources.files import read_csv, read_csv_archive
from rillcast.sources.topics import EARLIEST, FolderTopic, open_topic, read_topic
from rillcast.storage.tables import Table
from rillcast.streaming import archive, counts
from rillcast.streaming.drills import FailOnceTopic, FailOnceWriter
from rillcast.streaming.ingest import quarantine_lines
from rillcast.streaming.jobs import (
    AVAILABLE_NOW,
    NO_DELAY_TRIGGER,
    JobFailed,
    supervise,
)
from rillcast.streaming.live.counts import append_closed_windows
from rillcast.streaming.relays import relay_as_json, publish_file_lines
from rillcast.streaming.replay import FileReplay
from rillcast.streaming.sinks import (
    write_batches,
    write_console,
    write_csv_stream,
    write_foreach,
)
from rillcast.streaming.snapshots import read_latest_snapshot, read_snapshots
from rillcast.streaming.writers import ExactlyOnceFolder
from tests.builders import at, frame, records, send
from tests.compare import assert_rows_equal, collect_rows


class UnacknowledgedTopic(FolderTopic):
    """Topic that writes the second micro-batch and then fails once, simulating a crash before checkpointing."""

    at_least_once = False
    has_failed = False

    def send(self, messages, order, delivery):
        sent = super().send(messages, order, None if self.at_least_once else delivery)
        if delivery.number == 1 and not self.has_failed:
            self.has_failed = True
            raise ConnectionError("no acknowledgement")
        return sent


@pytest.fixture
def feed(spark, tmp_path):
    return open_topic(spark, f"{tmp_path}/feed")


@pytest.fixture
def totals(spark, tmp_path):
    return open_topic(spark, f"{tmp_path}/totals")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


def test_counts_include_late_duplicate_and_malformed_lines(feed, totals, checkpoint):
    send(feed, f"1,{at()},Door,Raised", f"1,{at(days=900)},Heat,Raised")
    with counts.count_sensor_types(
        feed, totals, checkpoint, NO_DELAY_TRIGGER, EARLIEST
    ) as job:
        for lines in (
            [f"1,{at(days=-30)},Door,Raised"] * 2,
            ["1,,Door", "plain words", None, "1,,null"],
        ):
            job.catch_up()
            send(feed, *lines)
        job.catch_up()
    expected = [("Door", 4, None, "Door:4"), ("Heat", 1, None, "Heat:1")]
    expected += [(None, 2, None, "null:2"), ("null", 1, None, "null:1")]
    assert_rows_equal(read_latest_snapshot(totals), expected)
    assert_rows_equal(
        read_snapshots(totals).groupBy("snapshot").count(), [(0, 2), (1, 2), (2, 4)]
    )


@pytest.mark.parametrize(
    "at_least_once", [False, True], ids=["folder", "broker that resends"]
)
def test_replayed_batch_is_counted_once(
    spark, tmp_path, feed, checkpoint, at_least_once
):
    totals = UnacknowledgedTopic(spark, f"{tmp_path}/totals", "totals")
    totals.at_least_once = at_least_once
    events_df = parse_events(read_topic(feed, EARLIEST))
    failures = []
    for _ in range(3):
        send(feed, "1,,Door")
        failures += supervise(
            lambda: counts.resume_counts(events_df, ["type"], totals, checkpoint),
            restarts=1,
        )
    assert len(failures) == 1 and totals.scan().count() == 3 + at_least_once
    assert_rows_equal(
        read_snapshots(totals).select("snapshot", "value"),
        [(0, "Door:1"), (1, "Door:2"), (2, "Door:3")],
    )


def test_deduplicates_across_restarts_and_replays(spark, tmp_path, feed, checkpoint):
    totals = UnacknowledgedTopic(spark, f"{tmp_path}/totals", "totals")
    first_batch = ["1,2025-03-01 10:00:00,Door,Raised", None, None]
    second_batch = [
        "1,2025-03-01T12:00:00+02:00,Door,Raised,extra",
        "2,2025-03-01 10:00:00,Door,Raised",
        None,
    ]
    for lines in (first_batch, second_batch, first_batch + second_batch):
        send(feed, *lines)
        supervise(
            lambda: counts.count_distinct_events(
                read_topic(feed, EARLIEST), totals, checkpoint
            ),
            restarts=1,
        )
    snapshot_df = read_latest_snapshot(totals, "total bigint, duplicates bigint").drop(
        "key"
    )
    assert_rows_equal(snapshot_df, [(2, 4, "Door:2"), (1, 5, "null:1")])


def test_backfill_is_counted_once(spark, feed, totals, checkpoint):
    history_df = frame(spark, [("1,,Door",), ("1,,Leak",)], "line_text string")
    stream_df = read_topic(feed, EARLIEST).withColumn("msg_key", F.lit(b"1"))
    for _ in range(2):
        send(feed, "1,,Door")
        counts.backfill_and_count_events(
            history_df, stream_df, totals, checkpoint
        ).wait()
    assert_rows_equal(
        read_latest_snapshot(totals).select("value"), [("Door:3",), ("Leak:1",)]
    )


@pytest.mark.parametrize("branch", ["counts", "detail"])
def test_failure_in_either_branch_stops_job(spark, feed, totals, checkpoint, branch):
    def start_detail_query(events_df, detail_checkpoint, trigger):
        def process_batch(batch_df, write_id):
            if branch == "detail":
                raise OSError("disk full")
            return False

        return write_batches(
            events_df, process_batch, "append", detail_checkpoint, trigger
        )

    send(feed, "1,,Door")
    sink = FailOnceTopic(totals, trigger_number=0) if branch == "counts" else totals
    with pytest.raises(JobFailed) as exc_info:
        counts.count_sensor_types(
            feed, sink, checkpoint, NO_DELAY_TRIGGER, EARLIEST, start_detail_query
        ).wait()
    assert (
        exc_info.value.checkpoint == f"{checkpoint}/{branch}"
        and not spark.streams.active
    )


def test_starting_job_preserves_session_config(spark, feed, totals, checkpoint):
    original_conf = spark.conf.getAll
    counts.count_distinct_events(
        read_topic(feed, EARLIEST), totals, checkpoint, AVAILABLE_NOW
    ).wait()
    assert spark.conf.getAll == original_conf


def test_console_row_limit_does_not_truncate_aggregation_state(
    feed, checkpoint, capsys
):
    counts_df = counts.running_counts(parse_events(read_topic(feed, EARLIEST)))
    for total in (1, 2):
        send(feed, *(f"1,,Aux:{n}" for n in range(40)))
        write_console(counts_df, "complete", checkpoint, rows=3).wait()
        assert capsys.readouterr().out.count(f" {total}|") == 3
    send(feed, "1,,Door")
    write_console(counts_df, "complete", checkpoint, rows=50).wait()
    assert capsys.readouterr().out.count(" 2|") == 40


def test_closed_windows_are_emitted_once_and_evicted_from_state(
    spark, tmp_path, feed, checkpoint
):
    with append_closed_windows(
        read_topic(feed, EARLIEST), f"{tmp_path}/out", checkpoint, NO_DELAY_TRIGGER
    ) as job:
        for minutes in ([1, 19], [9, 20], [2, 45]):
            send(feed, *(f"1,{at(minutes=minute)},Door" for minute in minutes))
            job.catch_up()
        open_window_count = (
            job.queries[checkpoint].lastProgress.stateOperators[0].numRowsTotal
        )
    output_df = spark.read.parquet(f"{tmp_path}/out").select("window_start", "total")
    assert_rows_equal(output_df, [(at(), 2), (at(minutes=10), 1), (at(minutes=20), 1)])
    assert open_window_count == 1


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, feed, checkpoint):
    values = [
        None,
        "",
        "null",
        '""',
        '"',
        " a ",
        "\\",
        '\\"',
        "a,b",
        "\r",
        "\n",
        "\r\n",
        "a\n",
    ]
    values += ["#", "\x00", "\ufeff", "é" * 70_000]
    send(feed, *values)
    pairs_df = decode_key_value(read_topic(feed, EARLIEST)).selectExpr(
        "value AS first", "value AS last"
    )
    write_csv_stream(pairs_df, f"{tmp_path}/csv", checkpoint).wait()
    assert_rows_equal(
        read_csv_archive(spark.read, f"{tmp_path}/csv", "first string, last string"),
        zip(values, values),
    )


def test_boundary_timestamps_round_trip_through_csv_and_json(
    spark, tmp_path, feed, totals
):
    times = [
        "0001-01-01 00:00:00+18:00",
        "1582-10-10",
        "1969-12-31 23:59:59.999999",
        "9999-12-31 23:59:59.5-18:00",
    ]
    send(feed, *(f"1,{time}" for time in times))
    archive.archive_events(feed, f"{tmp_path}/csv", f"{tmp_path}/archiving").wait()
    relay_as_json(feed, totals, f"{tmp_path}/relaying").wait()
    expected_micros = collect_rows(
        parse_events(feed.scan()).selectExpr("unix_micros(date_time)")
    )
    assert (None,) not in expected_micros
    for events_df in (
        archive.read_archive(spark, f"{tmp_path}/csv"),
        parse_json_events(totals.scan()),
    ):
        assert_rows_equal(
            events_df.selectExpr("unix_micros(date_time)"), expected_micros
        )


def test_compaction_is_idempotent_and_includes_new_events(
    spark, tmp_path, feed, checkpoint
):
    archive_path = f"{tmp_path}/archive"
    table_path = f"{tmp_path}/table"
    first_batch = [f"1,{at()},Door,a", f"1,{at(days=1)},Door,a", "2,junk"]
    second_batch = [f"1,{at()},Door,a", f"3,{at(days=-9)},,"]
    for lines in (first_batch, second_batch):
        send(feed, *lines)
        archive.archive_events(feed, archive_path, checkpoint).wait()
        archive.compact_archive(spark, archive_path, table_path).wait()
        files = archive.read_compacted(spark, table_path).inputFiles()
        archive.compact_archive(spark, archive_path, table_path).wait()
        assert archive.read_compacted(spark, table_path).inputFiles() == files
        compacted_rows = collect_rows(archive.read_compacted(spark, table_path))
        assert_rows_equal(
            [row[:4] for row in compacted_rows], collect_rows(parse_events(feed.scan()))
        )
        assert all(
            day == (time and time.date()) for _, time, _, _, day in compacted_rows
        )


def test_every_record_is_accepted_or_rejected(spark, tmp_path, feed, checkpoint):
    accepted = Table(spark, f"{tmp_path}/accepted")
    rejected = Table(spark, f"{tmp_path}/rejected")
    for lines in ([f"1,{at()},Door,", None], ["1,junk,Door,Raised"]):
        send(feed, *lines)
        quarantine_lines(
            read_topic(feed, EARLIEST), accepted, rejected, checkpoint
        ).wait()
    assert_rows_equal(
        accepted.read().select("id", "date_time", "type", "message"),
        [("1", at(), "Door", "")],
    )
    expected_rejects = [(None, "null_value"), (b"1,junk,Door,Raised", "bad_time")]
    assert_rows_equal(rejected.read().select("msg_value", "reason"), expected_rejects)


def test_foreach_writer_close_receives_send_error(spark, tmp_path, checkpoint):
    call_log_path = tmp_path / "calls.txt"

    class RecordingWriter:
        def open(self, partition_id, epoch_id):
            self.seen = [f"open {partition_id} {epoch_id}"]
            return True

        def process(self, row):
            self.seen.append("process")

        def close(self, error):
            call_log_path.write_text(
                ", ".join([*self.seen, f"close {type(error).__name__}"])
            )

    records(spark, ["a", "b", "c"]).coalesce(1).write.parquet(f"{tmp_path}/capture")
    single_partition_df = read_topic(open_topic(spark, f"{tmp_path}/capture"), EARLIEST)
    writer = FailOnceWriter(RecordingWriter(), {"msg_value": b"c"})
    with pytest.raises(JobFailed):
        write_foreach(single_partition_df, writer, "append", checkpoint).wait()
    assert (
        call_log_path.read_text() == "open 0 0, process, process, close ConnectionError"
    )


def test_exactly_once_sink_handles_repartitioned_replays_and_cancelled_attempts(
    spark, tmp_path
):
    sink = ExactlyOnceFolder(spark, f"{tmp_path}/odd name", spark.range(0).schema)
    first_run = [(0, 0, [0]), (0, 1, [1]), (1, 1, [2])]
    second_run = [(0, 1, [1]), (0, 1, [1, 2, 3]), (0, 1, [1, 2])]
    for attempts in (first_run, second_run):
        writer = sink.new_writer()
        for partition_id, epoch_id, values in attempts:
            writer.open(partition_id, epoch_id)
            for value in values:
                writer.process((value,))
            writer.close(None)
    assert_rows_equal(sink.read(), [(0, 0), (1, 1), (2, 1), (3, 1)])


def test_exactly_once_sink_preserves_timestamps(spark, tmp_path, feed, checkpoint):
    send(
        feed,
        "1,2024-11-03 05:30:00.000001,Door",
        "1,2024-11-03 06:30:00,Door",
        "1,junk",
    )
    events_df = parse_events(read_topic(feed, EARLIEST))
    sink = ExactlyOnceFolder(spark, f"{tmp_path}/target", events_df.schema)
    write_foreach(events_df, sink.new_writer(), "append", checkpoint).wait()
    assert_rows_equal(
        sink.read().drop("epoch_id"), collect_rows(parse_events(feed.scan()))
    )


def test_latest_snapshot_is_empty_for_topic_without_snapshots(totals):
    send(totals, "Door:1")
    assert read_latest_snapshot(totals).isEmpty()


def test_new_file_with_old_modification_time_is_published(tmp_path, feed, checkpoint):
    (tmp_path / "in").mkdir()
    for name, age_in_days in [("fresh", 0), ("delayed", 90)]:
        input_file = tmp_path / "in" / name
        input_file.write_text(name)
        os.utime(input_file, (0, input_file.stat().st_mtime - age_in_days * 86_400))
        publish_file_lines(f"{tmp_path}/in", feed, checkpoint).wait()
    assert_rows_equal(
        decode_key_value(feed.scan()), [(None, "fresh"), (None, "delayed")]
    )


def test_replay_splits_long_file_and_repeats_header_in_each_part(spark):
    lines = [
        "",
        " ",
        "",
        "",
        "header",
        *map(str, range(10)),
        "",
        "",
        "",
        "header",
        "last",
    ]
    numbered_lines = [(7, n, text) for n, text in enumerate(lines, 1)]
    lines_df = frame(
        spark, numbered_lines, "file_id bigint, line_no bigint, line_text string"
    )
    with FileReplay(lines_df, header=True, lines_per_part=3) as replay:
        replay.deliver(0)
        csv_df = read_csv(spark, replay.path, "text string")
        assert len(csv_df.inputFiles()) == 7
        assert_rows_equal(
            csv_df.select(FileReplay.file_id(), "text"),
            [(7, text) for text in lines[5:] if text],
        )
