"""Test column expressions and line parsing. The malformed inputs are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rillcast.functions.numbers import parse_number
from rillcast.functions.text import (
    decode_utf8,
    encode_utf8,
    format_message,
    split_tokens,
)
from rillcast.functions.times import parse_date, parse_event_time, to_utc_date
from rillcast.operators.parsing import (
    validate_records,
    parse_events,
    format_sensor_line,
)
from tests.builders import frame, records
from tests.compare import collect_rows

VALID_TIMESTAMPS = {
    "2025-03-02 14:14:43": datetime(2025, 3, 2, 14, 14, 43),
    "2025-3-2T4:5:6": datetime(2025, 3, 2, 4, 5, 6),
    " 2025-03-02 14:14:43.1234569\r\n": datetime(2025, 3, 2, 14, 14, 43, 123456),
    "2025-03-02T00:10:00+02:00": datetime(2025, 3, 1, 22, 10),
    "2025-03-02 23:10:00.5-03:30 ": datetime(2025, 3, 3, 2, 40, 0, 500000),
    "2025-03-02T14:14:43Z": datetime(2025, 3, 2, 14, 14, 43),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-11-02 01:30:00": datetime(2025, 11, 2, 1, 30),
    "1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999999),
    "0001-01-01": datetime.min,
    "9999-12-31 23:59:59.999999": datetime.max,
    "2025-03-02 14:14": datetime(2025, 3, 2, 14, 14),
    "2025-03-02T14": datetime(2025, 3, 2, 14),
    "2024-02-29": datetime(2024, 2, 29),
    "2025-03": datetime(2025, 3, 1),
    "2025": datetime(2025, 1, 1),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "epoch",
    "1741377833",
    "20250",
    "02/03/2025 14:14:43",
    "14:14:43",
    "T14:14:43",
    "0000-01-01",
    "2025-02-29",
    "2025-13-01",
    "2025-03-02 24:00:00",
    "2025-03-02 23:59:60",
    "2025-03-02T",
    "2025-03-02 14:14Z",
    "2025-03-02 14:14:43.",
    "2025-03-02 14:14:43 UTC",
    "2025-03-02 14:14:43+0200",
    "2025-03-02 14:14:43+25:00",
    "+2025-03-02",
    "２０２５-03-02",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Yield a function that evaluates an expression for each value of column ``x``, with ANSI mode on and off."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate(expression, values, data_type="string"):
        return [
            row[0]
            for row in collect_rows(
                frame(spark, [(v,) for v in values], f"x {data_type}").select(
                    expression
                )
            )
        ]

    yield evaluate
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_event_time_parses_valid_timestamps(apply):
    assert apply(parse_event_time("x"), VALID_TIMESTAMPS) == list(
        VALID_TIMESTAMPS.values()
    )


def test_parse_event_time_returns_null_for_invalid_timestamps(apply):
    assert apply(parse_event_time("x"), INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_to_utc_date(apply):
    assert apply(to_utc_date("x"), VALID_TIMESTAMPS.values(), "timestamp") == [
        ts.date() for ts in VALID_TIMESTAMPS.values()
    ]


def test_parse_date(apply):
    cases = {" 2024-02-29\t": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 0", "", None]
    )
    assert apply(parse_date("x"), cases) == list(cases.values())


def test_parse_number(apply):
    cases = {"7": 7.0, " -1.5\n": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01, "007": 7.0}
    cases |= dict.fromkeys(["T", "M", "NaN", "Infinity", "1e999", "0,5", "1.0*"])
    cases |= dict.fromkeys(
        [
            "1d",
            "0x10",
            ".",
            "-",
            "1e",
            "--1",
            "1-",
            "1.2.3",
            "1 2",
            "- 1",
            "1e1.5",
            "",
            None,
        ]
    )
    assert apply(parse_number("x"), cases) == list(cases.values())


def test_decode_utf8_replaces_invalid_sequences_per_unicode_standard(apply):
    rng = random.Random(1)
    alphabet = bytes.fromhex(
        "41 2c 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    values = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(2000)]
    assert apply(decode_utf8("x"), values, "binary") == [
        value.decode(errors="replace") for value in values
    ]
    assert apply(encode_utf8("x"), values, "binary") == values


@pytest.mark.parametrize(
    "sep", [",", "|", ".", "\\", "\\E", "[a]", " ", "\n", "→", "ab"]
)
def test_split_tokens_treats_separator_as_literal(apply, sep):
    values = ["", "x", sep, f'{sep}"a{sep}b"{sep}{sep}c\r{sep}']
    assert apply(split_tokens("x", sep), [*values, None]) == [
        *(tuple(v.split(sep)) for v in values),
        None,
    ]


def test_split_tokens_rejects_empty_separator():
    with pytest.raises(ValueError):
        split_tokens("x", "")


def test_format_message_renders_null_as_text(apply):
    assert apply(format_message(["x", F.lit(11)]), ["Door", "", None]) == [
        "Door:11",
        ":11",
        "null:11",
    ]


def test_each_line_yields_one_event_and_its_first_validation_error(spark):
    noon = datetime(2025, 3, 2, 12)
    cases = {
        "4,2025-03-02 12:00:00, Door,": (("4", noon, " Door", ""), None),
        None: ((None, None, None, None), "null_value"),
        "": (("", None, None, None), "too_few_fields"),
        "plain words": (("plain words", None, None, None), "too_few_fields"),
        '4,2025-03-02 12:00:00,"a,b",c': (("4", noon, '"a', 'b"'), "too_many_fields"),
        ",junk,,x": (("", None, "", "x"), "empty_id"),
        " ,junk,,x": ((" ", None, "", "x"), "bad_time"),
        "4,2025-03-02 12:00:00,,x": (("4", noon, "", "x"), "empty_type"),
    }
    records_df = records(spark, cases)
    assert collect_rows(parse_events(records_df)) == [
        event for event, _ in cases.values()
    ]
    assert collect_rows(validate_records(records_df).select("reason")) == [
        (reason,) for _, reason in cases.values()
    ]


def test_parse_events_accepts_custom_fields_and_separator(spark):
    parsed_df = parse_events(
        records(spark, ["a;2025-03-02;b,c;d"]), ["site", "date_time", "note"], sep=";"
    )
    assert collect_rows(parsed_df) == [("a", datetime(2025, 3, 2), "b,c")]


def test_format_sensor_line_uses_utc_with_second_precision(spark):
    df = frame(
        spark,
        [(1, datetime(2025, 3, 9, 2, 30, 5, 999999), None)],
        "id int, time timestamp, note string",
    )
    df = df.withColumn("clock", F.expr("TIMESTAMP_NTZ '2025-03-09 02:30:00'"))
    assert collect_rows(df.select(format_sensor_line(df, df.columns))) == [
        ("1,2025-03-09 02:30:05,,2025-03-09 02:30:00",)
    ]
