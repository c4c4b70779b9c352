"""Scalability tests covering scans, shuffles and the distribution of skewed keys across tasks."""

import re
from datetime import timedelta
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from rillcast.operators.counting import top_per_group
from rillcast.operators.ordered import assign_row_numbers, aggregate_preceding
from rillcast.operators.parsing import parse_timestamped_events
from rillcast.operators.timelines import (
    aggregate_activity_buckets,
    compute_lateness_by_type,
    sessions,
)
from rillcast.plans import counts, parsing, reading, tables, timelines, windows
from rillcast.session import session_defaults, new_workspace_path
from rillcast.sources.captures import open_captured_topic, load_table
from tests.compare import assert_rows_equal

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_rows_per_file(spark, df) -> list[int]:
    """Count the rows that each task wrote to the intermediate table behind ``df``."""
    counts_df = (
        spark.read.parquet(*df.inputFiles()).groupBy("_metadata.file_path").count()
    )
    return [row_count for _, row_count in counts_df.collect()]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_large(spark):
    with session_defaults(spark, LARGE_DATA_CONF):
        yield


def test_parsing_avoids_shuffles_and_python_udfs(spark, data_dir, explain):
    assert not re.search(
        "Exchange|Python", explain(parsing.sensor_event_parse(spark, data_dir))
    )


def test_type_counts_reads_only_payload_and_skips_timestamp_parsing(
    spark, data_dir, explain
):
    plan = explain(counts.type_counts(spark, data_dir))
    assert (
        "ReadSchema: struct<msg_value:binary>" in plan
        and "partial_count" in plan
        and "RLIKE" not in plan
    )


def test_event_time_filter_does_not_duplicate_parsing(spark, data_dir, explain):
    assert (
        explain(
            parse_timestamped_events(
                load_table(spark, data_dir, "sensor_topic"), "type"
            )
        ).count("split(")
        == 1
    )


def test_topic_filter_is_pushed_down_to_parquet_scan(spark, data_dir, explain):
    assert "EqualTo(topic,notices)" in explain(
        open_captured_topic(spark, data_dir, "message_topics", "notices").scan()
    )


@pytest.mark.parametrize(
    "plan",
    [
        reading.topic_lost_offsets,
        tables.published_total_increments,
        timelines.fume_heat_matches,
        timelines.sensor_sessions,
        timelines.sensor_silences,
        windows.late_event_audit,
        windows.sliding_type_counts,
    ],
    ids=lambda plan: plan.__name__,
)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, data_dir, as_if_large, explain, plan
):
    assert not re.search("Cartesian|Broadcast|Python", explain(plan(spark, data_dir)))


def test_session_spans_multiple_blocks_without_intermediate_table(spark):
    gap = timedelta(minutes=10)
    events_df = spark.range(1000).selectExpr(
        "'hub' AS id", "'Door' AS type", "timestamp_seconds(id * 600) AS date_time"
    )
    sessions_df = sessions(
        aggregate_activity_buckets(events_df, gap, "id", "type"), gap
    )
    assert sessions_df.inputFiles() == []
    bounds_df = sessions_df.selectExpr(
        "unix_seconds(session_start) AS start",
        "unix_seconds(session_end) AS end",
        "events",
    )
    assert_rows_equal(bounds_df, [(0, 599_400, 1000)])


def test_lag_report_cross_joins_only_distinct_consumers_and_partitions(
    spark, data_dir, as_if_large, explain
):
    plan = explain(reading.reader_lag(spark, data_dir))
    assert not re.search("Broadcast|Python|collect_list", plan)
    assert set(re.findall(r"CartesianProduct .*\n[ :+-]*(\w+) \(", plan)) == {
        "HashAggregate"
    }


def test_top_per_group_applies_limit_before_shuffle(spark, explain):
    totals_df = spark.range(9).selectExpr("id % 2 AS type", "id", "id AS total")
    assert re.search(
        r"row_number\(\), 3, Partial",
        explain(top_per_group(totals_df, "type", "id", 3)),
    )


def test_running_sum_of_single_key_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(20_000).withColumn("key", F.expr("id < 0"))
    running_sum_df = aggregate_preceding(
        df, ["key"], ["id"], F.shiftright("id", 6), {"before": (F.sum, F.lit(1))}
    )
    partition_sizes = (
        running_sum_df.filter("id = coalesce(before, 0)")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 20_000
        and max(size for _, size in partition_sizes) < 4_000
    )


def test_row_numbering_of_duplicates_is_distributed_across_tasks(spark, as_if_large):
    numbered_df = assign_row_numbers(
        spark.range(20_000).selectExpr("id < 0 AS key", "id < 0 AS n"),
        ["key"],
        ["n"],
        "number",
    )
    assert max(count_rows_per_file(spark, numbered_df)) < 4_000


def test_events_with_same_arrival_time_are_split_into_blocks(spark, as_if_large):
    burst_df = spark.range(200_000).selectExpr(
        "'Door' AS type",
        "timestamp_seconds(if(id = 7, 0, 5)) AS msg_time",
        "timestamp_seconds(if(id < 9, 4000 * id, 0)) AS date_time",
        "0 AS partition_id",
        "id AS msg_offset",
    )
    lateness_df = compute_lateness_by_type(burst_df)
    assert_rows_equal(lateness_df, [("Door", 200_000, 0, 199_998, 199_998, 0, 28_000)])
    assert max(count_rows_per_file(spark, lateness_df)) < 40_000


def test_workspace_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(mock_spark, "job")
