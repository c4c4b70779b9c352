"""Test that compaction validates event counts without extra scans, using synthetic sensor lines."""

from unittest.mock import patch

import pytest
from pyspark.sql import Observation

from rillcast.operators.parsing import EVENT_FIELDS, parse_events
from rillcast.plans.tables import archive_compaction
from rillcast.session import session_defaults
from rillcast.sources.topics import open_topic
from rillcast.streaming.archive import archive_events, compact_archive, read_compacted
from rillcast.streaming.jobs import JobFailed
from tests.builders import at, records, send
from tests.compare import assert_rows_equal, collect_rows
from tests.costs import count_plans, losing_a_file, count_spark_jobs

VALID_LINE = f"1,{at()},Door,Raised"
EDGE_CASE_LINES = [
    VALID_LINE,
    VALID_LINE,
    None,
    "",
    "2,junk",
    f",{at()},,",
    f"1,{at(days=-9)}",
    f"3,{at(days=1)},Door,a,b",
]


@pytest.fixture
def feed(spark, tmp_path):
    return open_topic(spark, f"{tmp_path}/feed")


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/table"


@pytest.fixture
def compact(spark, tmp_path, feed, table):
    def archive_and_start_compaction(*lines: str | None):
        send(feed, *lines)
        archive_events(feed, f"{tmp_path}/archive", f"{tmp_path}/checkpoint").wait()
        return compact_archive(spark, f"{tmp_path}/archive", table)

    return archive_and_start_compaction


def test_row_count_check_reads_only_parquet_footers(spark, compact):
    with count_plans(spark) as plans:
        initial_jobs = count_spark_jobs(spark, compact(VALID_LINE))
        incremental_jobs = count_spark_jobs(spark, compact(VALID_LINE))
    assert 0 < initial_jobs <= 4 and 0 < incremental_jobs <= 7
    assert len(plans) == 2 and all(
        "PushedAggregation: [COUNT(*)]" in plan for plan in plans
    )


def test_preserves_malformed_and_duplicate_events_in_new_and_existing_partitions(
    spark, feed, table, compact
):
    columns = ["id", "unix_micros(date_time)", "type", "message"]
    for _ in range(2):
        compact(
            *EDGE_CASE_LINES,
            "4,0001-01-01 00:00:00+18:00",
            "4,9999-12-31 23:59:59-18:00",
        ).wait()
        expected = collect_rows(parse_events(feed.scan()).selectExpr(*columns))
        assert_rows_equal(read_compacted(spark, table).selectExpr(*columns), expected)


def test_header_only_file_produces_empty_table(spark, tmp_path, table):
    partition_dir = tmp_path / "archive" / "arrival_day=2025-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "empty.csv").write_text(",".join(EVENT_FIELDS) + "\n")
    compact_archive(spark, str(partition_dir.parent), table).wait()
    assert_rows_equal(read_compacted(spark, table), [])


@pytest.mark.parametrize(
    "earlier, arriving, counts",
    [
        ([], [VALID_LINE], "0 of 1"),
        ([], [VALID_LINE, None], "1 of 2"),
        ([VALID_LINE], [VALID_LINE], "0 of 2"),
    ],
)
def test_missing_output_file_fails_job_and_leaves_table_unchanged(
    spark, table, compact, earlier, arriving, counts
):
    if earlier:
        compact(*earlier).wait()
    with losing_a_file(table), pytest.raises(
        JobFailed, match=f"stored {counts} events"
    ):
        compact(*arriving).wait()
    assert read_compacted(spark, table).count() == len(earlier)


def test_double_counted_observation_does_not_fail_compaction(spark, table, compact):
    with patch.object(Observation, "get", {"events": 2}):
        compact(VALID_LINE).wait()
    assert read_compacted(spark, table).count() == 1


def test_summary_counts_malformed_events_and_files_per_day_in_two_shuffles(
    spark, tmp_path, capsys
):
    records(spark, EDGE_CASE_LINES).write.parquet(f"{tmp_path}/sensor_topic.parquet")
    with session_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        summary_df = archive_compaction(spark, str(tmp_path))
    summary_df.explain()
    expected = [
        (None, 3, 2, 0, 3, 2),
        (at().date(), 3, 2, 2, 0, 2),
        (at(days=-9).date(), 1, 1, 0, 1, 1),
        (at(days=1).date(), 1, 1, 1, 0, 1),
    ]
    assert_rows_equal(summary_df, expected)
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_topic_produces_empty_summary(spark, tmp_path):
    records(spark, []).write.parquet(f"{tmp_path}/sensor_topic.parquet")
    assert_rows_equal(archive_compaction(spark, str(tmp_path)), [])
