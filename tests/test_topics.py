"""Tests for publishing and subscribing to topics."""

import json
import os
import re
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rillcast.operators.offsets import DataLossError
from rillcast.operators.parsing import RECORD_ID_COLUMNS, decode_key_value
from rillcast.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    build_offset_filter,
    open_topic,
    publish_keyed,
    read_topic,
)
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.relays import view_topic
from rillcast.streaming.sinks import materialize_stream
from tests.builders import at, frame, records, send
from tests.compare import assert_rows_equal, collect_rows

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def test_publish_keeps_offsets_contiguous_and_preserves_per_key_order(spark, tmp_path):
    messages = [
        (n, ["hot", "hot", "", None, f"k{n % 7}"][n % 5], str(n)) for n in range(400)
    ]
    for batch in (messages[:200], messages[200:]):
        topic = open_topic(spark, f"{tmp_path}#feed", {"partitions": "3"})
        publish_keyed(
            frame(spark, reversed(batch), "n int, k string, v string"),
            "k",
            "v",
            topic,
            order=["n"],
        )

    sent = sorted(collect_rows(decode_key_value(topic.scan(), keep=RECORD_ID_COLUMNS)))
    assert_rows_equal([row[2:] for row in sent], [row[1:] for row in messages])
    for partition in range(3):
        offsets = [
            offset for msg_partition, offset, *_ in sent if msg_partition == partition
        ]
        assert offsets == list(range(len(offsets)))
    for key in {key for _, key, _ in messages} - {None}:
        assert len({row[0] for row in sent if row[2] == key}) == 1
        assert [row[3] for row in sent if row[2] == key] == [
            value for _, msg_key, value in messages if msg_key == key
        ]


def test_offsets_stay_contiguous_with_many_topics(spark, tmp_path):
    topics = open_topic(spark, str(tmp_path))
    for start_id in (0, 3000):
        messages_df = spark.range(start_id, start_id + 3000).withColumn(
            "site", F.expr("string(id % 1500)")
        )
        publish_keyed(messages_df, F.lit("k"), "id", topics, topic="site", order=["id"])
    expected = [(str(n % 1500), n // 1500, "k", str(n)) for n in range(6000)]
    assert_rows_equal(
        decode_key_value(topics.scan(), ["topic", "msg_offset"]), expected
    )


def test_large_publish_to_one_partition_leaves_no_offset_gaps_or_staging_data(
    spark, tmp_path
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    topic = open_topic(spark, str(tmp_path), {"partitions": 1})
    publish_keyed(spark.range(150_000), F.lit("hot"), "id", topic, order=["id"])
    assert (
        topic.scan().filter("msg_offset = bigint(string(msg_value))").count() == 150_000
    )
    hidden_file_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("*/_*/**/*.parquet")
    )
    assert (
        set(os.listdir(checkpoint_dir)) == initial_entries
        and hidden_file_bytes < 20_000
    )


def test_idle_partition_keeps_its_end_offset(spark, tmp_path):
    topics = open_topic(spark, str(tmp_path), {"partitions": 1})
    for name in ("a", "b", "a"):
        publish_keyed(spark.range(1), None, "id", topics, topic=F.lit(name))
    assert_rows_equal(
        topics.scan().select("topic", "msg_offset"), [("a", 0), ("a", 1), ("b", 0)]
    )


def test_offset_filter_is_pushed_down_and_exact_with_many_partitions(
    spark, tmp_path, capsys
):
    spark.range(1000).selectExpr(
        "id % 100 AS partition_id", "id div 100 AS msg_offset"
    ).write.parquet(f"{tmp_path}/t")
    records_df = open_topic(spark, f"{tmp_path}/t").scan()
    records_df.filter(build_offset_filter({3: 7})).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,7\)", capsys.readouterr().out
    )
    offsets = {partition: partition % 11 for partition in range(90)}
    assert records_df.filter(build_offset_filter(offsets)).count() == 1000 - sum(
        offsets.values()
    )


def test_failed_or_duplicate_publish_adds_no_records(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/feed")
    with pytest.raises(Exception, match="refused"):
        publish_keyed(
            spark.range(9),
            None,
            F.expr("if(id < 8, id, raise_error('refused'))"),
            topic,
        )
    results = [
        publish_keyed(spark.range(9), None, "id", topic, delivery=Delivery("job", 0))
        for _ in range(2)
    ]
    assert results == [True, False] and topic.scan().count() == 9


def test_publish_continues_offsets_after_imported_records(spark, tmp_path):
    records(spark, ["old"], first_offset=41).write.mode("append").parquet(str(tmp_path))
    topic = FolderTopic(spark, str(tmp_path), "feed", partitions=1)
    send(topic, "new")
    assert_rows_equal(
        decode_key_value(topic.scan(), ["msg_offset"]),
        [(41, None, "old"), (42, None, "new")],
    )


def test_late_subscriber_skips_existing_records_and_resumes_from_checkpoint(
    spark, tmp_path, capsys
):
    topic = open_topic(spark, f"{tmp_path}/feed")
    output_table = Table(spark, f"{tmp_path}/seen")
    for line in ("before", "while down"):
        send(topic, line)
        view_topic(topic, f"{tmp_path}/checkpoint", transcript=output_table).wait()
    assert_rows_equal(output_table.read(), [(None, "while down")])
    assert "while down" in capsys.readouterr().out


def test_late_subscriber_to_capture_folder_reads_only_new_files(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/feed")
    output_table = Table(spark, f"{tmp_path}/seen")
    for offset, line in enumerate(["before", "second", "third"]):
        records(spark, [line], offset).write.mode("append").parquet(f"{tmp_path}/feed")
        view_topic(topic, f"{tmp_path}/checkpoint", transcript=output_table).wait()
    assert_rows_equal(output_table.read(), [(None, "second"), (None, "third")])


def test_checkpoint_overrides_latest_starting_offsets(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/feed")
    output_table = Table(spark, f"{tmp_path}/seen")
    for start in (EARLIEST, LATEST):
        send(topic, start)
        view_topic(
            topic,
            f"{tmp_path}/checkpoint",
            starting_offsets=start,
            transcript=output_table,
        ).wait()
    assert_rows_equal(output_table.read(), [(None, EARLIEST), (None, LATEST)])


def test_missing_offsets_raise_only_with_fail_on_data_loss(spark, tmp_path):
    records(spark, ["a", "b"], first_offset=5).write.parquet(f"{tmp_path}/feed")
    topic = open_topic(spark, f"{tmp_path}/feed")
    with pytest.raises(DataLossError, match="partition 0 has lost offsets 2 to 4"):
        read_topic(topic, {0: 2})
    assert (
        materialize_stream(read_topic(topic, {0: 2}, fail_on_data_loss=False)).count()
        == 2
    )
    assert materialize_stream(read_topic(topic, {0: 6, 8: 0})).count() == 1


@pytest.mark.parametrize(
    ("start", "option"),
    [
        (LATEST, "latest"),
        (EARLIEST, "earliest"),
        ({0: 17, 1: None}, json.dumps({"feed": {"0": 17, "1": -2}})),
    ],
)
def test_kafka_subscription_options_and_record_schema(spark, tmp_path, start, option):
    mock_spark = MagicMock()
    mock_options = mock_spark.readStream.format.return_value.options
    record = (b"k", b"v", "feed", 1, 17, at(), 0, None)
    mock_options.return_value.load.return_value = frame(
        spark, [record], KAFKA_SOURCE_SCHEMA
    )

    topic = open_topic(
        mock_spark, "kafka://one:9092,two:9092/feed", {"maxOffsetsPerTrigger": 10}
    )
    stream_df = read_topic(topic, start, fail_on_data_loss=False)

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": 10,
        "subscribe": "feed",
        "includeHeaders": True,
        "startingOffsets": option,
        "failOnDataLoss": False,
    }
    assert stream_df.dtypes == FolderTopic(spark, str(tmp_path)).scan().dtypes


def test_kafka_publish_writes_each_key_in_order_from_one_task(spark):
    messages_df = frame(
        spark, [(n, f"k{n % 3}") for n in range(60, 0, -1)], "n int, k string"
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_keyed(
            messages_df, "k", "n", KafkaTopic(spark, "one:9092", "feed"), order=["n"]
        )
    written_df = mock_save.call_args.args[0]._df
    assert written_df.columns == ["topic", "key", "value", "headers"]
    sent = collect_rows(
        written_df.select("key", F.spark_partition_id(), F.expr("int(string(value))"))
    )
    for key in (b"k0", b"k1", b"k2"):
        partition_ids, values = zip(*(row[1:] for row in sent if row[0] == key))
        assert len(set(partition_ids)) == 1 and list(values) == sorted(values)
