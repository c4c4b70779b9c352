"""Check plans with partly nondeterministic or approximate output against brute-force results."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from rillcast.plans import estimates, parsing, publishing, sql, tables, weather, windows
from rillcast.sources.files import WEATHER_MEASURES
from tests.compare import assert_rows_equal, collect_rows


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_count_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def is_quantile_within_tolerance(
    estimate: float, values: list[float], probability: float
) -> bool:
    values, tolerance = sorted(values), 0.002 * len(values) + 1
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


def test_published_messages_are_partitioned_and_ordered_per_key(
    spark, data_dir, database
):
    published = collect_rows(publishing.keyed_message_publish(spark, data_dir))
    expected_sql = """
        SELECT topic, msg_key, msg_value,
               if(msg_key IS NULL, NULL, row_number() OVER (PARTITION BY topic, msg_key ORDER BY message_id))
        FROM outbound_messages"""
    assert_rows_equal([row[:4] for row in published], database.rows(expected_sql))
    for offsets in group_by_key(
        ((topic, partition), offset) for topic, *_, partition, offset in published
    ).values():
        assert sorted(offsets) == list(range(len(offsets)))
    for partitions in group_by_key(
        (row[:2], row[4]) for row in published if row[1] is not None
    ).values():
        assert len(set(partitions)) == 1


def test_json_relay_is_lossless(spark, data_dir, database):
    relayed_df = publishing.events_json_relay(spark, data_dir)
    database.assert_matches(
        relayed_df.drop("key", "value"), parsing.SENSOR_EVENT_PARSE_SQL
    )
    for _, offset, key, value, sensor, event_time, _, message in collect_rows(
        relayed_df
    ):
        payload = json.loads(value)
        assert (key, payload["msg_offset"], payload.get("message")) == (
            sensor,
            offset,
            message,
        )
        assert (
            event_time is None
            or payload["date_time"]
            == event_time.isoformat(timespec="microseconds") + "Z"
        )


def test_custom_sink_delivers_exactly_once_after_failed_send(
    spark, data_dir, database, caplog
):
    delivered_df = publishing.custom_sink_delivery(spark, data_dir)
    database.assert_matches(delivered_df.drop("epoch_id"), parsing.EVENT_MESSAGES_SQL)
    assert_rows_equal(delivered_df.select("epoch_id").distinct(), [(0,), (1,)])
    assert "restart 1 of 1" in caplog.text


def test_compacted_archive_partitions_all_events_by_date(spark, data_dir, database):
    daily_df = tables.archive_compaction(spark, data_dir)
    expected_sql = f"""
        SELECT date_time::date, count(*), count(DISTINCT id), count(DISTINCT type), count(*) - count(message), 1
        FROM {sql.EVENTS} GROUP BY 1"""
    assert_rows_equal(daily_df, database.rows(expected_sql))


def test_closed_windows_drop_only_late_events(spark, data_dir, database):
    ten_minutes = timedelta(minutes=10)
    arrivals = database.rows(
        f"SELECT msg_time, date_time, type FROM {sql.TIMED_EVENTS} ORDER BY msg_time"
    )
    total_counts, on_time_counts, max_event_time = Counter(), Counter(), datetime.min
    for _, batch in groupby(arrivals, key=lambda row: row[0]):
        batch = list(batch)
        max_event_time = max(
            max_event_time, *(event_time for _, event_time, _ in batch)
        )
        for _, event_time, event_type in batch:
            start = event_time - (event_time - datetime.min) % ten_minutes
            total_counts[start, start + ten_minutes, event_type] += 1
            on_time_counts[start, start + ten_minutes, event_type] += (
                max_event_time - event_time <= ten_minutes
            )

    rows = collect_rows(windows.watermarked_window_counts(spark, data_dir))
    emitted_counts = {row[:3]: row[3] for row in rows}
    closed_windows = {
        window for window in total_counts if window[1] <= max_event_time - ten_minutes
    }
    assert len(emitted_counts) == len(rows) and set(emitted_counts) <= closed_windows
    assert all(
        on_time_counts[window] <= emitted_counts.get(window, 0) <= total_counts[window]
        for window in closed_windows
    )


def test_active_sensor_estimates(spark, data_dir, database):
    exact_counts = database.rows(
        f"SELECT type, count(*), count(DISTINCT id) FROM {sql.EVENTS} GROUP BY type"
    )
    assert_rows_equal(estimates.approx_active_sensors(spark, data_dir), exact_counts)


def test_rolling_sensor_estimates(spark, data_dir, database):
    ids_by_day = group_by_key(
        database.rows(f"SELECT msg_time::date, id FROM {sql.EVENTS}")
    )
    rows = collect_rows(estimates.approx_rolling_sensors(spark, data_dir))
    assert {day: event_count for day, event_count, *_ in rows} == {
        day: len(ids) for day, ids in ids_by_day.items()
    }
    for day, _, *window_estimates in rows:
        for estimate, window_days in zip(window_estimates, (1, 7, 10_000)):
            ids = {
                sensor
                for other_day in ids_by_day
                if 0 <= (day - other_day).days < window_days
                for sensor in ids_by_day[other_day]
            }
            assert is_count_within_tolerance(estimate, len(ids - {None}))


def test_heavy_hitter_sensor_estimates(spark, data_dir, database):
    exact_counts = dict(
        database.rows(
            f"SELECT id, count(*) FROM {sql.EVENTS} WHERE id IS NOT NULL GROUP BY id"
        )
    )
    total = sum(exact_counts.values())
    rows = collect_rows(estimates.approx_heavy_sensors(spark, data_dir))
    assert {
        sensor for sensor, count in exact_counts.items() if count > 0.002 * total
    } <= {row[0] for row in rows}
    for sensor, estimate, record_count in rows:
        assert record_count == total and exact_counts[sensor] >= 0.001 * total >= abs(
            estimate - exact_counts[sensor]
        )


def test_delay_quantiles(spark, data_dir, database):
    query = f"SELECT type, (epoch_us(msg_time) - epoch_us(date_time)) / 1e6 FROM {sql.TIMED_EVENTS}"
    delays = group_by_key(database.rows(query))
    rows = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert len(rows) == len(delays)
    for event_type, event_count, *quantiles, max_delay in rows:
        assert (event_count, max_delay) == (
            len(delays[event_type]),
            max(delays[event_type]),
        )
        assert all(
            is_quantile_within_tolerance(q, delays[event_type], probability)
            for q, probability in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_weather_quantiles(spark, data_dir, database):
    columns = zip(
        *database.rows(f"SELECT {', '.join(WEATHER_MEASURES)} FROM {sql.WEATHER}")
    )
    measurements = {
        name: [v for v in values if v is not None]
        for name, values in zip(WEATHER_MEASURES, columns)
    }
    rows = collect_rows(weather.approx_weather_quantiles(spark, data_dir))
    assert len(rows) == 7 * len(WEATHER_MEASURES)
    for name, percentile, count, estimate in rows:
        assert count == len(measurements[name]) and is_quantile_within_tolerance(
            estimate, measurements[name], percentile / 100
        )


def test_samples_are_drawn_from_source_records_of_same_type(spark, data_dir, database):
    query = f"SELECT type, partition_id, msg_offset, value FROM {sql.EVENTS}"
    records = group_by_key((row[0], row[1:]) for row in database.rows(query))
    samples = group_by_key(
        (row[0], row[1:])
        for row in collect_rows(estimates.event_sample_per_type(spark, data_dir))
    )
    assert samples.keys() == records.keys()
    for event_type, sample in samples.items():
        assert sorted(row[0] for row in sample) == list(
            range(1, min(100, len(records[event_type])) + 1)
        )
        assert {row[1] for row in sample} == {len(records[event_type])}
        assert len({row[2:] for row in sample} & set(records[event_type])) == len(
            sample
        )
