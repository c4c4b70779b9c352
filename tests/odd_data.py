"""Copy a dataset and add edge-case rows. All added rows, including their corrupted text, are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2025, 3, 2, 12, tzinfo=UTC)

SENSOR_LINES = [
    "",
    ",,,",
    "no commas at all",
    "\ufeff7,2025-03-02,Door,Raised",
    "#7,2025-3-2 1:2:3,null,null",
    ' 7 ,2025-03-02T11:00:00.1234567+05:30,"Door",a "quoted" \\ word',
    "7,2025-03-02 24:00:00,Door,Raised",
    "7,2025-02-30 10:00:00,Door",
    "7,10:00:00,Door,Cleared,extra,fields",
    "7,2024-03-10 02:30:00,Door,Raised",
    "7,2024-11-03 01:30:00,Door,Cleared",
    "7,1969-12-31 23:59:59.5,Heat,1",
    "7,1969-12-31 23:50:00,Fume,1",
    "7,1500-01-01,Fume,1",
    "7,2025,Fume,",
    "8,2025-03-02 10:55:00,Fume,Raised",
    "8,2025-03-02 10:55:00,Fume,Cleared",
    "8,2025-03-02T10:55:00Z,Fume,Raised",
    "8,2025-03-02 10:55:00,Heat,x",
    "8,2025-03-02 11:05:00,Heat,x",
    "8,2025-03-02 11:05:00.000001,Heat,x",
    ",2025-03-02 11:15:00.000002,\U0001f525,\x00",
]
SENSOR_VALUES = [
    None,
    b"9,2025-03-02 10:00:00,Door,line\r\nbreaks\rin\nit",
    b"9,2025-03-02 10:00:00\n",
    b"\xff9,2025-03-02 10:00:00,Do\xe2\x82or,\xf0\x9f",
    *(line.encode() for line in SENSOR_LINES * 2),
]
VALID_TOTALS = [b":5", b"a:b:7", b"a:b:3", b"y\nz:4", b"\xff:2"]
INVALID_TOTALS = [b"x:", b"x:-1", b"x:1\n", b"x:" + b"9" * 19, b"x:\xd9\xa3", None]
KEYED_MESSAGES = [
    (b"\xff", b"a"),
    (b"\xfe", b"b"),
    (b"", None),
    (b"", b""),
    (b"k", b"v"),
    (b"k", None),
    (None, b"\xed\xa0\x80"),
]
WEATHER_LINES = [
    "",
    "   ",
    "whatever,comes,first",
    "2020-01-01",
    ",,,,,,,,",
    '"a,b","",3, 4 ,5,6,7,8,9,10',
    "# note",
    "\\,x",
]
NUMBERS = [
    "1e1",
    "+.5",
    "5.",
    "-0.0",
    "1e999",
    "Infinity",
    "0x1p3",
    "1d",
    "\t7\n",
    "1 2",
    "",
    None,
    "٣",
]
DATES = [
    "2020-02-30",
    "2020-2-3",
    " 2020-02-03 ",
    "2020-02-03",
    "2020-02-03T00",
    "",
    None,
] * 2


def _build_envelopes(topic: str, messages: list[tuple]) -> list[tuple]:
    """Build Kafka records from key-value pairs in a dedicated partition, with offset gaps and descending timestamps."""
    return [
        (key, value, topic, 77, 2**40 + 3 * n, NOON - timedelta(hours=9 * (n // 2)), 0)
        for n, (key, value) in enumerate(messages)
    ]


def _build_file_rows(file_id: int, lines: list[str]) -> list[tuple]:
    return [
        (file_id, f"odd {file_id}/*", n, line, NOON) for n, line in enumerate(lines, 1)
    ]


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    sensor_messages = [
        (b"\xff7" if n % 3 else None, value) for n, value in enumerate(SENSOR_VALUES)
    ]
    measurements = [
        [NUMBERS[(n + shift) % len(NUMBERS)] for shift in range(8)]
        for n in range(len(NUMBERS))
    ]
    return {
        "sensor_topic": _build_envelopes("sensor-feed", sensor_messages),
        "message_topics": _build_envelopes("notices", KEYED_MESSAGES),
        "totals_topics": _build_envelopes(
            "odd site", [(None, value) for value in VALID_TOTALS + INVALID_TOTALS]
        ),
        "offset_commits": [
            ("archive", 77, 2**40 + 4, NOON),
            ("archive", 77, 2**40 + 1, NOON),
            ("archive", 78, 5, NOON),
            ("Archive", 77, 2**41, NOON),
            ("", 77, 0, NOON),
        ],
        "outbound_messages": [(-1, "a/b c", "", None)] * 2
        + [(-2, "", None, ""), (2**50, "notices", "", "x")],
        "sensor_files": _build_file_rows(-5, SENSOR_LINES)
        + _build_file_rows(900, SENSOR_LINES[3:])
        + _build_file_rows(901, [""]),
        "weather_files": _build_file_rows(900, WEATHER_LINES)
        + _build_file_rows(901, [" "])
        + _build_file_rows(902, ["header only"]),
        "weather_days": [
            (-n - 1, 900 + n // 12, NOON, DATES[n], *row)
            for n, row in enumerate(measurements)
        ],
        "weather_incoming": [
            (-n - 1, 900, NOON, DATES[n], *row[:7])
            for n, row in enumerate(measurements)
        ]
        * 2,
        "events": [
            (-1, None, None, None, None, None),
            (-1, None, 3, "a,b", 1.0, "x,y"),
            (-2, None, 3, "null", 1.0, None),
            (-3, datetime(2024, 1, 2), -1, None, float("nan"), None),
            (-3, datetime(2024, 1, 2), -2, "view", float("inf"), None),
            (-4, datetime(2023, 12, 31, 23, 59, 59), 10**9, "view", 2.0, None),
        ],
        "customer": [(-1, None, None, None, None), (-2, None, -1, None, None)],
        "nation": [(-1, "", None)],
    }


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> str:
    """Write each table as a directory of two Parquet files: the original rows and the edge-case rows."""
    for name, rows in _build_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table, table_dir / "given.parquet")
        pq.write_table(edge_cases, table_dir / "odd.parquet")
    return str(target_dir)
