"""Compare block-partitioned operators with sequential reference implementations on random data with a skewed key."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rillcast.functions.times import DAY, HOUR, MINUTE
from rillcast.operators import offsets, timelines
from rillcast.operators.ordered import assign_row_numbers, aggregate_preceding
from rillcast.operators.planning import broadcast_if_small
from rillcast.session import session_defaults
from tests.builders import at, frame
from tests.compare import assert_rows_equal, collect_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def generate_sensor_timestamps(
    seed: int, intervals: list[timedelta]
) -> dict[str, list]:
    """Generate timestamps per sensor, starting before 1970 and spaced by the boundary intervals under test."""
    rng, timestamps = random.Random(seed), {}
    for sensor, count in {"hub": 1500, "": 200, "b": 200, "lone": 1}.items():
        timestamps[sensor] = [at(days=-20150)]
        for interval in rng.choices(intervals, k=count - 1):
            timestamps[sensor].append(timestamps[sensor][-1] + interval)
    return timestamps


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(spark, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), n, rng.choice([None, *range(9)]))
        for n in range(-300, 300)
    ]
    expected, seen = [], defaultdict(list)
    for key, n, value in sorted(rows, key=lambda row: row[1], reverse=descending):
        expected.append(
            (
                key,
                n,
                value,
                sum(seen[key]) if seen[key] else None,
                max(seen[key], default=None),
            )
        )
        seen[key] += [] if value is None else [value]
    aggregates = {"so_far": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    df = frame(spark, rows, "key string, n int, value int")
    assert_rows_equal(
        aggregate_preceding(
            df, ["key"], ["n"], F.shiftright("n", 3), aggregates, descending
        ),
        expected,
    )


@pytest.mark.parametrize("order", [[], ["n"]])
def test_row_numbers_are_contiguous_with_duplicates(spark, order):
    rows = [("hot", 5)] * 300 + [
        (key, n) for n in range(200, 0, -1) for key in ("hot", None)
    ]
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = collect_rows(
            assign_row_numbers(
                frame(spark, rows, "key string, n int"), ["key"], order, "number"
            )
        )
    assert_rows_equal([row[:2] for row in numbered], rows)
    for key in ("hot", None):
        row_numbers, values = zip(
            *sorted(
                (row_number, n) for row_key, n, row_number in numbered if row_key == key
            )
        )
        assert row_numbers == tuple(range(len(row_numbers)))
        assert not order or list(values) == sorted(values)


def test_broadcast_hint_is_applied_only_to_small_dataframes(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, max_bytes=100) is df
    assert broadcast_if_small(df, max_bytes=10_000) is not df


@pytest.mark.parametrize("breaks", [1, 60], ids=["sessions of days", "short sessions"])
def test_sessionization(spark, breaks):
    gap, rng = 10 * MINUTE, random.Random(2)
    events, expected = [], []
    for sensor, timestamps in generate_sensor_timestamps(
        breaks,
        [timedelta(0), MINUTE, gap, gap] * 150 + [gap + ONE_MICROSECOND] * breaks,
    ).items():
        sessions = []
        for ts in timestamps:
            if not sessions or ts - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append((ts, rng.choice([None, *"abcdef"])))
        events += [(sensor, *event) for session in sessions for event in session]
        expected += [
            (
                sensor,
                session[0][0],
                session[-1][0],
                len(session),
                len({event_type for _, event_type in session} - {None}),
            )
            for session in sessions
        ]
    df = frame(spark, events, "id string, date_time timestamp, type string")
    buckets_df = timelines.aggregate_activity_buckets(df, gap, "id", "type")
    assert_rows_equal(timelines.sessions(buckets_df, gap), expected)


def test_inactivity_gaps(spark):
    timestamps_by_sensor = generate_sensor_timestamps(
        3, [timedelta(0), HOUR, DAY, DAY + ONE_MICROSECOND, 9 * DAY]
    )
    max_event_time = max(timestamps[-1] for timestamps in timestamps_by_sensor.values())
    expected = [
        (
            sensor,
            prev_ts,
            next_ts,
            ((next_ts or max_event_time) - prev_ts) // timedelta(seconds=1),
        )
        for sensor, timestamps in timestamps_by_sensor.items()
        for prev_ts, next_ts in pairwise([*timestamps, None])
        if (next_ts or max_event_time) - prev_ts > DAY
    ]
    df = frame(
        spark,
        [(s, t) for s, timestamps in timestamps_by_sensor.items() for t in timestamps],
        "id string, date_time timestamp",
    )
    assert_rows_equal(
        timelines.silences(timelines.aggregate_activity_buckets(df, DAY, "id"), DAY),
        expected,
    )


def test_alarm_episodes(spark):
    rng = random.Random(4)
    timestamps = generate_sensor_timestamps(
        4, [timedelta(0), MINUTE, 25 * MINUTE, 5 * HOUR]
    )
    signals = {
        (sensor, rng.choice("ab"), ts, rng.random() < 0.7)
        for sensor in timestamps
        for ts in timestamps[sensor]
    }
    episodes, open_episodes = [], {}
    for sensor, event_type, ts, raised in sorted(
        signals, key=lambda signal: (signal[2], not signal[3])
    ):
        if raised:
            if (sensor, event_type) not in open_episodes:
                episodes.append(
                    open_episodes.setdefault(
                        (sensor, event_type), [sensor, event_type, ts, None, 0]
                    )
                )
            open_episodes[sensor, event_type][4] += 1
        elif (sensor, event_type) in open_episodes:
            open_episodes.pop((sensor, event_type))[3] = ts
    df = frame(
        spark, signals, "id string, type string, date_time timestamp, raised boolean"
    )
    assert_rows_equal(timelines.build_alarm_episodes(df), episodes)


@pytest.mark.parametrize("within", [timedelta(0), 10 * MINUTE, 3 * HOUR])
def test_count_following_events(spark, within):
    rng = random.Random(5)
    timestamps = generate_sensor_timestamps(
        5, [timedelta(0), ONE_MICROSECOND, 5 * MINUTE, 5 * MINUTE, 10 * MINUTE, HOUR]
    )
    events = {
        (sensor, ts, rng.random() < 0.4)
        for sensor in timestamps
        for ts in timestamps[sensor]
    }
    expected = []
    for sensor, ts, _ in filter(lambda event: event[2], events):
        following_times = [
            t
            for s, t, is_leading in events
            if s == sensor and not is_leading and ts <= t <= ts + within
        ]
        expected.append(
            (sensor, ts, len(following_times), min(following_times, default=None))
        )
    df = frame(spark, events, "id string, date_time timestamp, leads boolean")
    assert_rows_equal(timelines.count_following_events(df, within), expected)


@pytest.fixture(scope="module")
def log(spark):
    """Build three partitions with offset gaps of varying size, and consumers before, within and past their ranges."""
    rng, records = random.Random(6), []
    for partition, offset in enumerate([0, 2**33 - 700, -130]):
        for step in rng.choices([1, 2, 64, 65, 5000], [300, 6, 1, 1, 1], k=2500):
            records.append((partition, offset, at(seconds=rng.randrange(10**6))))
            offset += step
    partition_offsets = [
        (row[0], row[1] + rng.choice([-1, 0, 1])) for row in rng.sample(records, 12)
    ]
    partition_offsets += [(1, 2**33 - 900), (1, 2**33), (0, 10**9), (9, 0)]
    positions = [
        (f"reader {n}", *partition_offset)
        for n, partition_offset in enumerate(partition_offsets)
    ]
    dfs = (
        frame(
            spark, records, "partition_id bigint, msg_offset bigint, msg_time timestamp"
        ),
        frame(
            spark, positions, "reader_name string, partition_id bigint, position bigint"
        ),
    )
    return records, positions, dfs


def test_lost_offsets(log):
    records, positions, dfs = log
    expected = [
        (
            consumer,
            partition,
            prev_offset + 1,
            next_offset - 1,
            next_offset - prev_offset - 1,
        )
        for consumer, partition, position in positions
        for prev_offset, next_offset in pairwise(
            [
                position - 1,
                *(o for p, o, _ in records if p == partition and o >= position),
            ]
        )
        if next_offset > prev_offset + 1
    ]
    assert_rows_equal(offsets.find_lost_offsets(*dfs), expected)
    _, partition, first_offset, last_offset, _ = min(expected, key=lambda gap: gap[1:3])
    with pytest.raises(
        offsets.DataLossError,
        match=f"partition {partition} has lost offsets {first_offset} to {last_offset}",
    ):
        offsets.find_lost_offsets(*dfs, strict=True)


def test_consumer_lag(log):
    records, positions, dfs = log
    expected = []
    for consumer, committed_partition, committed_offset in positions:
        for partition in range(3):
            position = committed_offset if partition == committed_partition else None
            unread_times = [
                ts
                for p, offset, ts in records
                if p == partition and (position is None or offset >= position)
            ]
            end_offset = max(offset for p, offset, _ in records if p == partition) + 1
            expected.append(
                (
                    consumer,
                    partition,
                    position,
                    end_offset,
                    len(unread_times),
                    min(unread_times, default=None),
                )
            )
    assert_rows_equal(offsets.compute_consumer_lag(*dfs), expected)
