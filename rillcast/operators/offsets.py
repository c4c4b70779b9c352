"""Committed offsets, consumer lag and data loss detection for a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.operators.ordered import aggregate_preceding
from rillcast.operators.planning import broadcast_if_small
from rillcast.session import materialize

# Offsets are bucketed into blocks by dropping their low bits, which limits each sort to one block of a partition.
_COUNTING_BITS = 12
_SORTING_BITS = 16


class DataLossError(RuntimeError):
    """Raised when records that a consumer has not read are no longer in the topic."""


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return each consumer's latest committed offset per partition as ``position``. A commit may rewind the offset."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits_df.groupBy("reader_name", "partition_id").agg(
        latest_commit["next_offset"].alias("position")
    )


def get_starting_offsets(
    records_df: DataFrame, commits_df: DataFrame, reader_name: str
) -> dict[int, int | None]:
    """Return a consumer's committed offset for each topic partition, or None where it has never committed."""
    positions_df = get_committed_offsets(
        commits_df.filter(F.col("reader_name") == reader_name)
    )
    partitions_df = (
        records_df.select("partition_id")
        .distinct()
        .join(positions_df, "partition_id", "left")
    )
    return {row.partition_id: row.position for row in partitions_df.collect()}


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets in each partition, with exclusive bounds ``after`` and ``before``.

    ``after`` is null for the range before the first retained record. Offsets are packed into 64-bit bitmaps
    before the shuffle, and only the boundaries of each run of set bits are sorted.
    """
    bitmaps_df = records_df.groupBy(
        "partition_id", F.expr("shiftright(msg_offset, 6) AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"))
    bounds_df = (
        bitmaps_df.selectExpr(
            "*",
            "bits & ~shiftleft(bits, 1) AS firsts",
            "bits & ~shiftrightunsigned(bits, 1) AS lasts",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(firsts | lasts, bit) = 1")
        .selectExpr(
            "partition_id",
            "word * 64 + bit AS before",
            "getbit(firsts, bit) = 1 AS opens",
        )
    )
    block = F.shiftright("before", _SORTING_BITS)
    pairs_df = aggregate_preceding(
        bounds_df,
        ["partition_id"],
        ["before"],
        block,
        {"after": (F.max, F.col("before"))},
    )
    return pairs_df.filter("opens AND (after IS NULL OR after + 1 < before)").drop(
        "opens"
    )


def find_lost_offsets(
    records_df: DataFrame, positions_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Report each offset range at or after a consumer's position that is no longer in the topic.

    With ``strict``, any loss raises :class:`DataLossError` instead.
    """
    lost_df = (
        find_offset_gaps(records_df)
        .join(positions_df, "partition_id")
        .filter("position < before")
        .withColumn("first_lost", F.expr("greatest(after + 1, position)"))
        .selectExpr(
            "reader_name",
            "partition_id",
            "first_lost",
            "before - 1 AS last_lost",
            "before - first_lost AS lost_count",
        )
    )
    if strict and (
        gap := lost_df.orderBy("partition_id", "first_lost", "reader_name").first()
    ):
        raise DataLossError(
            f"partition {gap.partition_id} has lost offsets {gap.first_lost} to {gap.last_lost}, "
            f"which {gap.reader_name} has not read"
        )
    return lost_df


def compute_consumer_lag(records_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the unread record count and oldest unread timestamp for each consumer and partition.

    Records are scanned once and aggregated by block. Only blocks containing a consumer's position keep per-record
    detail, so the cost does not multiply with the number of consumers.
    """
    active_blocks_df = positions_df.selectExpr(
        "partition_id",
        f"shiftright(position, {_COUNTING_BITS}) AS block",
        "true AS occupied",
    ).distinct()
    range_start = F.expr(
        f"if(occupied, msg_offset, shiftleft(block, {_COUNTING_BITS})) AS start"
    )
    ranges_df = materialize(
        records_df.withColumn("block", F.shiftright("msg_offset", _COUNTING_BITS))
        .join(broadcast_if_small(active_blocks_df), ["partition_id", "block"], "left")
        .groupBy("partition_id", range_start)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(msg_time) AS oldest"),
            F.expr("max(msg_offset) AS last"),
        ),
        "offset-stretches",
    )

    # The report needs a row per consumer and partition. The cross join involves only those two lists, not the records.
    bounds_df = ranges_df.groupBy("partition_id").agg(
        F.expr("min(start) AS first_offset"), F.expr("max(last) + 1 AS end_offset")
    )
    consumer_offsets_df = (
        positions_df.select("reader_name")
        .distinct()
        .crossJoin(bounds_df)
        .join(positions_df, ["reader_name", "partition_id"], "left")
        .withColumn("start", F.coalesce("position", "first_offset"))
    )
    # Consumer rows have a null size, so in descending order they sort just after the range with the same start.
    lag_df = aggregate_preceding(
        ranges_df.unionByName(consumer_offsets_df, allowMissingColumns=True),
        ["partition_id"],
        ["start", "size"],
        F.shiftright("start", _SORTING_BITS),
        {"unread": (F.sum, F.col("size")), "oldest_unread": (F.min, F.col("oldest"))},
        descending=True,
    )
    return lag_df.filter("size IS NULL").selectExpr(
        "reader_name",
        "partition_id",
        "position",
        "end_offset",
        "coalesce(unread, 0) AS unread",
        "oldest_unread",
    )


def with_key_positions(messages_df: DataFrame) -> DataFrame:
    """Add ``key_position``, a 1-based row number by offset within each topic, partition and non-null key."""
    counted_df = aggregate_preceding(
        messages_df.filter("key IS NOT NULL"),
        ["topic", "partition_id", "key"],
        ["msg_offset"],
        F.shiftright("msg_offset", _SORTING_BITS),
        {"key_position": (F.sum, F.lit(1))},
    )
    keyed_df = counted_df.withColumn(
        "key_position", F.expr("coalesce(key_position, 0) + 1")
    )
    return keyed_df.unionByName(
        messages_df.filter("key IS NULL"), allowMissingColumns=True
    )
