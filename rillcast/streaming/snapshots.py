"""Publish and read snapshots of count tables as ``type:total`` messages.

The payload is plain text so any consumer can read it. It cannot distinguish a null type from the string ``null``
or identify its micro-batch, so each message also carries its row and its snapshot's ID and size as headers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.text import decode_utf8, format_message
from rillcast.operators.parsing import ISO_TIMESTAMP_OPTIONS
from rillcast.session import cached
from rillcast.sources.topics import Topic, publish_keyed
from rillcast.storage.commits import Delivery

TYPE_COUNTS_SCHEMA = "type string, total bigint"

_HEADERS_SQL = """array(
    named_struct('key', 'writer', 'value', binary(_writer)),
    named_struct('key', 'snapshot', 'value', binary(_snapshot)),
    named_struct('key', 'size', 'value', binary(_size)),
    named_struct('key', 'row', 'value', binary(_row))
)"""


def publish_snapshot(
    counts_df: DataFrame, keys: Sequence[str], target: Topic, write_id: Delivery
) -> bool:
    """Publish each row of ``counts_df`` as a keyless message of its colon-separated ``keys`` and ``total``."""
    with cached(counts_df):
        with_metadata_df = counts_df.withColumns(
            {
                "_writer": F.lit(write_id.writer),
                "_snapshot": F.lit(str(write_id.number)),
                "_size": F.lit(str(counts_df.count())),
                "_row": F.to_json(F.expr("struct(*)"), ISO_TIMESTAMP_OPTIONS),
            }
        )
        value = format_message([*keys, "total"])
        return publish_keyed(
            with_metadata_df,
            None,
            value,
            target,
            headers=F.expr(_HEADERS_SQL),
            delivery=write_id,
        )


def _extract_header(name: str) -> Column:
    return F.expr(
        f"string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS {name}"
    )


def _read_snapshot_messages(topic: Topic) -> DataFrame:
    messages_df = topic.scan().select(
        "msg_time",
        *map(_extract_header, ["writer", "snapshot", "size", "row"]),
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("value"),
    )
    return messages_df.filter("row IS NOT NULL").withColumn(
        "snapshot", F.expr("bigint(snapshot)")
    )


def _rows(messages_df: DataFrame, schema: str) -> DataFrame:
    deduplicated_df = messages_df.drop("msg_time", "size").distinct()
    return deduplicated_df.withColumn("row", F.from_json("row", schema)).select(
        "writer", "snapshot", "row.*", "key", "value"
    )


def read_snapshots(topic: Topic, schema: str = TYPE_COUNTS_SCHEMA) -> DataFrame:
    """Return every published row with its ``writer``, ``snapshot`` number, ``key`` and ``value``.

    A retried micro-batch reuses its snapshot number, and its republished rows are deduplicated.
    """
    return _rows(_read_snapshot_messages(topic), schema)


def read_latest_snapshot(topic: Topic, schema: str = TYPE_COUNTS_SCHEMA) -> DataFrame:
    """Return the rows of the latest complete snapshot, with each message's ``key`` and ``value``."""
    messages_df = _read_snapshot_messages(topic)
    snapshots_df = messages_df.groupBy("writer", "snapshot").agg(
        F.expr("count(DISTINCT row) >= nvl(max(bigint(size)), 0) AS whole"),
        F.expr("unix_micros(min(msg_time)) AS first_sent"),
        F.expr("unix_micros(max(msg_time)) AS last_sent"),
    )
    complete_df = snapshots_df.filter("whole").orderBy(
        F.desc("last_sent"), F.desc("snapshot")
    )
    writer_id, snapshot_id, first_sent = complete_df.select(
        "writer", "snapshot", "first_sent"
    ).first() or (None, None, 0)
    # Filter on time so Parquet predicate pushdown can skip older data.
    recent_df = messages_df.filter(
        F.col("msg_time") >= F.timestamp_micros(F.lit(first_sent))
    )
    latest_df = recent_df.filter(
        (F.col("writer") == writer_id) & (F.col("snapshot") == snapshot_id)
    )
    return _rows(latest_df, schema).drop("writer", "snapshot")
