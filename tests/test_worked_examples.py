"""Edge-case tests for plans, using small tables and hand-computed expected results."""

import math
from datetime import date

import numpy as np
import pytest

from rillcast.operators.profiling import (
    compute_feature_drift,
    compute_pairwise_correlations,
)
from rillcast.plans import counts, reading, tables, weather, windows
from rillcast.sources.files import WEATHER_SCHEMA
from tests.builders import RECORDS_SCHEMA, at, frame, records
from tests.compare import assert_rows_equal

FILE_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, line_text string, landed_at timestamp"
)
FIRST_DAY = date(2025, 3, 1)
SECOND_DAY = date(2025, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **inputs):
        for name, df in inputs.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return plan(spark, str(tmp_path))

    return run_plan


def totals(spark, messages):
    rows = [
        (None, text.encode(), site, 0, offset, time)
        for offset, (site, time, text) in enumerate(messages)
    ]
    return frame(spark, rows, RECORDS_SCHEMA)


def test_spike_requires_ten_events_and_more_than_one_sixth_of_prior_24h_count(
    spark, run
):
    by_type = {
        "Level": {0: 60, 24: 10},
        "Above": {0: 59, 24: 10},
        "Forgotten": {0: 60, 25: 10},
        "Few": {0: 9},
    }
    lines = [
        f"1,{at(hours=h)},{kind}"
        for kind, hourly in by_type.items()
        for h in hourly
        for _ in range(hourly[h])
    ]
    initial_spikes = [
        ("Level", at(), 60, 0),
        ("Above", at(), 59, 0),
        ("Forgotten", at(), 60, 0),
    ]
    later_spikes = [("Above", at(hours=24), 10, 59), ("Forgotten", at(hours=25), 10, 0)]
    assert_rows_equal(
        run(windows.type_rate_spikes, sensor_topic=records(spark, lines)),
        initial_spikes + later_spikes,
    )


def test_sliding_window_includes_start_and_excludes_end(spark, run):
    lines = [
        f"1,{at()},Door",
        f"1,{at()},Door",
        f"1,{at(minutes=59, seconds=59)},Heat",
        "1,never,Heat",
    ]
    expected = [
        (at(minutes=m), at(minutes=m + 60), "Door", 2, 2 / 3 if m == 0 else 1.0)
        for m in range(-50, 1, 10)
    ]
    expected += [
        (at(minutes=m), at(minutes=m + 60), "Heat", 1, 1 / 3 if m == 0 else 1.0)
        for m in range(0, 51, 10)
    ]
    assert_rows_equal(
        run(windows.sliding_type_counts, sensor_topic=records(spark, lines)), expected
    )


def test_counter_reset_across_midnight_uses_new_total_as_increment(spark, run):
    sent = [
        ("a", at(hours=hour), f"x:y:{total}")
        for hour, total in [(21, 5), (22, 9), (23, 9), (24, 2), (25, 6)]
    ]
    result_df = run(
        tables.published_total_increments,
        totals_topics=totals(spark, [*sent, ("a", at(), "x:y:-1")]),
    )
    assert_rows_equal(
        result_df, [("a", "x:y", FIRST_DAY, 3, 4, 0), ("a", "x:y", SECOND_DAY, 2, 6, 1)]
    )


def test_sums_latest_total_per_site_instead_of_max(spark, run):
    sent = [
        ("a", at(), "Door:90"),
        ("a", at(), "Door:4"),
        ("b", at(hours=2), "Door:1"),
        ("b", at(hours=1), "Door:70"),
    ]
    sent += [("b", at(), ":3"), ("b", at(), "7")]
    latest_df = run(tables.latest_published_totals, totals_topics=totals(spark, sent))
    assert_rows_equal(latest_df, [("Door", 2, 5, at(hours=2)), ("", 1, 3, at())])


def test_partition_top_key_breaks_ties_by_byte_order(spark, run):
    sent = [
        ("é".encode(), b"abc", 0),
        (b"z", None, 0),
        (b"z", b"", 0),
        ("é".encode(), b"d", 0),
        (None, b"ef", 1),
    ]
    rows = [
        (key, value, "feed", partition, offset, at())
        for offset, (key, value, partition) in enumerate(sent)
    ]
    profile_df = run(
        reading.topic_partition_profile, sensor_topic=frame(spark, rows, RECORDS_SCHEMA)
    )
    assert_rows_equal(
        profile_df,
        [(0, FIRST_DAY, 4, 0, 4, 3, "z", 2), (1, FIRST_DAY, 1, 1, 2, 2, None, 0)],
    )


def test_reconciliation_compares_counts_of_keyless_lines(spark, run):
    files_df = frame(
        spark,
        [(1, n, line, at()) for n, line in enumerate(["a", "a", "b", "", "c"], 1)],
        FILE_LINES_SCHEMA,
    )
    keyed_df = frame(spark, [(b"7", b"c", "feed", 1, 0, at())], RECORDS_SCHEMA)
    topic_df = records(spark, ["a", "b", "", "", "A", None]).union(keyed_df)
    expected = [
        ("a", 2, 1, "missing"),
        ("", 1, 2, "extra"),
        ("c", 1, 0, "missing"),
        ("A", 0, 1, "extra"),
    ]
    assert_rows_equal(
        run(
            reading.file_topic_reconciliation,
            sensor_files=files_df,
            sensor_topic=topic_df,
        ),
        expected,
    )


def test_weather_validation_allows_difference_of_exactly_one_degree(spark, run):
    lines = [
        "2024-02-29,50,40,46,0,0,1,20,1",
        "2023-02-29,50,40,46.5,0,0,0,18.5,0",
        "2024-01-01,40,50,45,T,-0.1,M,21.5,0",
        "2024-01-01,M,50,M,M,M,99,99,99",
    ]
    rows = [(row_id, 7, *line.split(",")) for row_id, line in enumerate(lines)]
    weather_df = frame(
        spark, rows, f"row_id bigint, station_id bigint, {WEATHER_SCHEMA}"
    )
    violations = {
        1: ["bad_date", "mean_mismatch"],
        2: ["min_above_max", "negative_amount", "degree_day_mismatch"],
    }
    expected = [
        (row_id, rule, 7) for row_id, rules in violations.items() for rule in rules
    ]
    assert_rows_equal(
        run(weather.weather_row_validation, weather_days=weather_df), expected
    )


def test_top_ten_breaks_ties_by_code_point_and_computes_share_over_all_sensors(
    spark, run
):
    lines = [f"{sensor},,Door" for sensor in "zzé987654321B"] + ["z,no type"]
    expected = [
        ("Door", 1, "z", 2, 2 / 13),
        *(("Door", n + 1, str(n), 1, 1 / 13) for n in range(1, 10)),
    ]
    assert_rows_equal(
        run(counts.top_sensors_per_type, sensor_topic=records(spark, lines)), expected
    )


def test_feature_drift_keeps_duplicate_decile_edges(spark):
    baseline_df = frame(spark, [(value,) for value in "0000000012"], "x string")
    current_df = frame(spark, [("0",), ("0.5",), ("1",), ("M",)], "x string")
    # The decile edges are eight zeros and a one, so 0 falls in bin 0, both 0.5 and 1 in bin 8, and 2 in bin 9.
    baseline_counts = [9, *[1] * 7, 2, 2, 1]
    current_counts = [2, *[1] * 7, 3, 1, 2]
    psi = sum(
        (b / 15 - a / 21) * math.log((b / 15) / (a / 21))
        for a, b in zip(baseline_counts, current_counts)
    )
    assert_rows_equal(
        compute_feature_drift(baseline_df, current_df, ["x"]), [("x", psi, 0, 1)]
    )


def test_highest_offset_deletes_or_restores_key_regardless_of_arrival_time(spark, run):
    sent = [
        (b"back", b"1"),
        (b"back", None),
        (b"back", b""),
        (b"gone", b"1"),
        (b"gone", None),
    ]
    sent += [(None, b"1"), (b"", b"2")]
    rows = [
        (key, value, "t", 0, offset, at(hours=-offset))
        for offset, (key, value) in enumerate(sent)
    ]
    latest_df = run(
        tables.topic_latest_values, message_topics=frame(spark, rows, RECORDS_SCHEMA)
    )
    assert_rows_equal(latest_df, [("t", 0, "back", "", 2), ("t", 0, "", "2", 6)])


def test_latest_state_orders_by_event_time_then_arrival_time_then_partition(spark, run):
    sent = [
        ("first", 5, 0, 9),
        ("winner", 5, 1, 1),
        ("lower partition", 5, 1, 0),
        ("stale", 4, 2, 9),
    ]
    rows = [
        (
            None,
            f"1,{at(hours=hour)},Door,{message}".encode(),
            "feed",
            partition,
            offset,
            at(days=day),
        )
        for offset, (message, hour, day, partition) in enumerate(sent)
    ]
    states_df = run(
        tables.sensor_latest_state, sensor_topic=frame(spark, rows, RECORDS_SCHEMA)
    )
    assert_rows_equal(states_df, [("1", "Door", at(hours=5), "winner", 4)])


def test_merge_deduplicates_events_with_equivalent_timestamps(spark, run):
    topic_df = records(
        spark,
        [
            "1,2025-03-01 01:00:00+01:00,Door",
            "1,2025-03-01T00:00:00,Door",
            "1,soon,Door",
        ],
    )
    files_df = frame(
        spark,
        [(1, 1, f"1,{at()},Door", at(days=-1)), (1, 2, f"1,{at()},Door,", at(days=-1))],
        FILE_LINES_SCHEMA,
    )
    expected = [
        ("1", at(), "Door", None, 2, 1, at(days=-1)),
        ("1", at(), "Door", "", 0, 1, at(days=-1)),
    ]
    assert_rows_equal(
        run(tables.event_table_merge, sensor_topic=topic_df, sensor_files=files_df),
        expected,
    )


def test_pairwise_correlations_match_pandas_for_twenty_columns_with_nulls(spark):
    rng = np.random.default_rng(0)
    values = np.where(rng.random((60, 20)) < 0.2, None, rng.normal(size=(60, 20)))
    df = frame(spark, values.tolist(), ", ".join(f"c{n:02} double" for n in range(20)))
    expected = df.toPandas().corr()
    actual = compute_pairwise_correlations(df, df.columns).collect()
    assert len(actual) == 190 and all(
        value == pytest.approx(expected[a][b]) for a, b, _, value in actual
    )
