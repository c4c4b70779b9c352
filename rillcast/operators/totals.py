"""Parsing and aggregation of the ``type:total`` messages that counting jobs publish, one topic per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.functions.text import decode_utf8
from rillcast.functions.times import to_utc_date
from rillcast.operators.ordered import (
    POSITION,
    aggregate_preceding_by_position,
    with_positions,
)
from rillcast.operators.parsing import ARRIVAL_ORDER


def parse_totals(records_df: DataFrame) -> DataFrame:
    """Parse messages ending in a colon and 1 to 18 digits into ``type`` and ``total``, dropping all others.

    The type is everything before the last colon, so it may contain colons or be empty.
    """
    return (
        records_df.select(
            "topic", *ARRIVAL_ORDER, decode_utf8("msg_value").alias("text")
        )
        .filter(r"text RLIKE r':[0-9]{1,18}\z'")
        .withColumn("digits", F.substring_index("text", ":", -1))
        .selectExpr(
            "topic",
            *ARRIVAL_ORDER,
            "left(text, length(text) - length(digits) - 1) AS type",
            "try_cast(digits AS bigint) AS total",
        )
    )


def compute_daily_increments(totals_df: DataFrame) -> DataFrame:
    """Convert parsed running totals into daily increments per site and type.

    A total lower than the previous one is treated as a counter reset and contributes its full value.
    An increase that overflows 64 bits is null.
    """
    ordered_df = with_positions(
        totals_df,
        ["topic", "type", *ARRIVAL_ORDER],
        keep=["topic", "type", "msg_time", "total"],
    )
    with_previous_df = aggregate_preceding_by_position(
        ordered_df,
        ["topic", "type"],
        {"previous": (F.max, F.struct(POSITION, "total"))},
    )
    increment_sql = "CASE WHEN previous IS NULL THEN 0 WHEN total < previous.total THEN total ELSE total - previous.total END"
    return with_previous_df.groupBy(
        "topic", "type", to_utc_date("msg_time").alias("day")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr(f"try_sum({increment_sql}) AS increase"),
        F.expr("count_if(total < previous.total) AS resets"),
    )
