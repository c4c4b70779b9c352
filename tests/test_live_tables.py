"""Test that live table results are independent of input batching and that sketch state stays small."""

import pytest
from pyspark.sql import functions as F

from rillcast.sources.captures import load_table
from rillcast.sources.topics import EARLIEST, open_topic, publish_keyed, read_topic
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.live.counts import SensorCounts, WindowCounts
from rillcast.streaming.live.latest import (
    DistinctEvents,
    LatestValues,
    SensorStates,
    SiteTotals,
    StationDays,
)
from rillcast.streaming.live.sketches import (
    ActiveSensors,
    DailySensors,
    HeavySensors,
    TypeSamples,
)
from rillcast.streaming.live.timelines import Alarms, Confirmations, Sessions, Silences
from tests.builders import at, records, send
from tests.compare import assert_rows_equal, collect_rows

MERGED_TABLE_CASES = [
    (LatestValues, "message_topics", ()),
    (SiteTotals, "totals_topics", ()),
    (SensorStates, "sensor_topic", ()),
    (DistinctEvents, "sensor_topic", ()),
    (Sessions, "sensor_topic", ()),
    (Silences, "sensor_topic", ()),
    (Alarms, "sensor_topic", ()),
    (Confirmations, "sensor_topic", ("Fume", "Heat")),
    (DailySensors, "sensor_topic", ()),
    (TypeSamples, "sensor_topic", ()),
]


@pytest.mark.parametrize(
    ("kind", "name", "settings"),
    MERGED_TABLE_CASES,
    ids=[kind.__name__ for kind, *_ in MERGED_TABLE_CASES],
)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, tmp_path, data_dir, kind, name, settings
):
    source_df = load_table(spark, data_dir, name)
    single_batch_table = kind(spark, f"{tmp_path}/once", *settings)
    incremental_table = kind(spark, f"{tmp_path}/parts", *settings)
    single_batch_table.merge(source_df)
    for batch_id in (0, 1, 1):
        incremental_table.merge(
            source_df.filter(F.pmod(F.hash("msg_offset"), 2) == batch_id),
            Delivery("job", batch_id),
        )
    assert_rows_equal(incremental_table.read(), collect_rows(single_batch_table.read()))


def test_trigger_writes_only_changed_counts(spark, tmp_path):
    feed = open_topic(spark, f"{tmp_path}/feed")
    table = SensorCounts(spark, f"{tmp_path}/table")
    for lines in (["1,,Door", "2,,Door", None], [None]):
        send(feed, *lines)
        table.follow(read_topic(feed, EARLIEST), f"{tmp_path}/checkpoint").wait()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/table/commit=1"), [(None, None, 2)]
    )
    assert_rows_equal(
        table.read(), [("1", "Door", 1), ("2", "Door", 1), (None, None, 2)]
    )


def test_event_arriving_weeks_late_updates_its_window(spark, tmp_path):
    feed = open_topic(spark, f"{tmp_path}/feed")
    table = WindowCounts(spark, f"{tmp_path}/table")
    for event_times in ([at(), at(days=30)], [at(days=31)], [at(minutes=59), "junk"]):
        send(feed, *(f"1,{event_time},Door" for event_time in event_times))
        table.follow(read_topic(feed, EARLIEST), f"{tmp_path}/checkpoint").wait()
    assert_rows_equal(
        table.read().select("window_start", "total"),
        [(at(), 2), (at(days=30), 1), (at(days=31), 1)],
    )


def test_undated_observations_are_quarantined_unchanged(spark, tmp_path, data_dir):
    source_df = load_table(spark, data_dir, "weather_days")
    table = StationDays(spark, f"{tmp_path}/days", Table(spark, f"{tmp_path}/undated"))
    assert [table.merge(source_df, Delivery("job", 0)) for _ in range(2)] == [
        True,
        False,
    ]
    undated_df = table.undated.read()
    assert undated_df.count() > 0 and undated_df.exceptAll(source_df).isEmpty()
    assert (
        undated_df.count() + table.read().agg(F.sum("versions")).first()[0]
        == source_df.count()
    )


def test_samples_are_evenly_distributed_across_offsets(spark, tmp_path):
    samples = TypeSamples(spark, str(tmp_path))
    samples.merge(records(spark, ["1,,Door"] * 4000))
    assert 35 <= samples.read().filter("msg_offset < 2000").count() <= 65


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Return a skewed topic of 300,000 records: three sensors have 100,000, 700 and 250; the rest have one each."""
    topic = open_topic(
        spark, str(tmp_path_factory.mktemp("crowd")), {"maxFilesPerTrigger": 4}
    )
    sensor_id_expr = "if(id < 100000, 'hub', if(id < 100700, '', if(id < 100950, 'light', string(id))))"
    publish_keyed(
        spark.range(300_000), "id", F.expr(f"{sensor_id_expr} || ',,Door'"), topic
    )
    return topic


def test_approximate_distinct_sensor_count_keeps_state_small(spark, tmp_path, crowd):
    table = ActiveSensors(spark, f"{tmp_path}/table")
    table.follow(read_topic(crowd, EARLIEST), f"{tmp_path}/checkpoint").wait()
    assert collect_rows(table.read()) == [
        ("Door", 300_000, pytest.approx(199_053, rel=0.03))
    ]
    assert (
        max(
            path.stat().st_size for path in tmp_path.glob("checkpoint/state/**/*.delta")
        )
        < 200_000
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, crowd
):
    table = HeavySensors(spark, f"{tmp_path}/table", shards=2)
    table.follow(read_topic(crowd, EARLIEST), f"{tmp_path}/checkpoint").wait()
    expected = [
        ("", pytest.approx(700, abs=300), 300_000),
        ("hub", pytest.approx(100_000, abs=300), 300_000),
    ]
    assert sorted(collect_rows(table.read())) == expected
