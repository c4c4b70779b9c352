"""Test that the quarantine job routes and counts records without extra scans, using synthetic sensor lines."""

import logging
from unittest.mock import patch

import pytest

from rillcast.sources.topics import EARLIEST, open_topic, read_topic
from rillcast.storage.tables import Table
from rillcast.streaming.ingest import quarantine_lines
from rillcast.streaming.jobs import JobFailed
from tests.builders import at, records
from tests.compare import assert_rows_equal
from tests.costs import count_plans, losing_a_file, count_spark_jobs

VALID_LINE = f"1,{at()},Door,Raised"
REJECTION_REASONS = {
    None: "null_value",
    "": "too_few_fields",
    f"{VALID_LINE},": "too_many_fields",
    f",{at()},Door,": "empty_id",
    "1,junk,Door,": "bad_time",
    f"1,{at()},,": "empty_type",
}


@pytest.fixture
def accepted(spark, tmp_path):
    return Table(spark, f"{tmp_path}/accepted")


@pytest.fixture
def rejected(spark, tmp_path):
    return Table(spark, f"{tmp_path}/rejected")


@pytest.fixture
def arrive(spark, tmp_path):
    return (
        lambda *lines: records(spark, lines)
        .write.mode("append")
        .parquet(f"{tmp_path}/feed")
    )


@pytest.fixture
def start(spark, tmp_path, accepted, rejected):
    topic = open_topic(spark, f"{tmp_path}/feed")
    return lambda: quarantine_lines(
        read_topic(topic, EARLIEST), accepted, rejected, f"{tmp_path}/progress"
    )


def test_micro_batch_runs_two_writes_and_counts_rows_from_parquet_footers(
    spark, arrive, start, caplog
):
    arrive(VALID_LINE, *REJECTION_REASONS)
    with count_plans(spark) as plans, caplog.at_level(logging.INFO, "rillcast"):
        assert 0 < count_spark_jobs(spark, start()) <= 6
    assert len(plans) == 2 and all(
        "PushedAggregation: [COUNT(*)]" in plan for plan in plans
    )
    assert "rejected 6 of 7 rows" in caplog.text


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [VALID_LINE],
        [*REJECTION_REASONS],
        [VALID_LINE, *REJECTION_REASONS, VALID_LINE],
    ],
)
def test_empty_valid_invalid_and_mixed_batches_are_appended_without_deduplication(
    arrive, start, accepted, rejected, lines
):
    for _ in range(2):
        arrive(*lines)
        start().wait()
    lines_with_offsets = [*enumerate(lines)] * 2
    expected_accepted = [
        (0, offset, "1", at(), "Door", "Raised")
        for offset, line in lines_with_offsets
        if line == VALID_LINE
    ]
    expected_rejected = [
        (
            0,
            offset,
            at(seconds=offset),
            None,
            None if line is None else line.encode(),
            REJECTION_REASONS[line],
        )
        for offset, line in lines_with_offsets
        if line != VALID_LINE
    ]
    assert_rows_equal(accepted.read(), expected_accepted)
    assert_rows_equal(rejected.read(), expected_rejected)


@pytest.mark.parametrize("side", ["accepted", "rejected"])
def test_missing_output_file_fails_batch_and_restart_recovers(
    tmp_path, arrive, start, accepted, rejected, side
):
    arrive(VALID_LINE, None)
    with losing_a_file(f"{tmp_path}/{side}"), pytest.raises(
        JobFailed, match=f"{side} was to get 1 rows, not 0"
    ):
        start().wait()
    assert not accepted.exists() and rejected.exists() == (side == "accepted")
    start().wait()
    assert accepted.read().count() == rejected.read().count() == 1


def test_replaying_fully_written_batch_is_idempotent(arrive, start, accepted, rejected):
    original_merge = accepted.merge

    def merge_and_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise ConnectionError("made-up outage")

    arrive(VALID_LINE, None)
    with patch.object(accepted, "merge", merge_and_fail), pytest.raises(
        JobFailed, match="outage"
    ):
        start().wait()
    start().wait()
    assert accepted.read().count() == rejected.read().count() == 1
