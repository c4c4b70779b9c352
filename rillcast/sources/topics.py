"""Topics backed by a Kafka cluster or a shared directory of Parquet files.

Both backends use the same envelope schema, so jobs can read them interchangeably:

=================  ===========================================================
``msg_key``        key as bytes, or null
``msg_value``      payload as bytes, or null
``topic``          topic name
``partition_id``   topic partition
``msg_offset``     offset within the partition
``msg_time``       record timestamp
``time_type``      0 if the producer set the timestamp, 1 if the broker did
``headers``        list of key-value pairs with binary values, or null
=================  ===========================================================
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName, as_column
from rillcast.functions.text import encode_utf8
from rillcast.operators.offsets import find_lost_offsets
from rillcast.operators.ordered import read_next_row_numbers, assign_row_numbers
from rillcast.session import create_report_df
from rillcast.sources.files import SUBFOLDERS, Reader, build_stream_options
from rillcast.storage.commits import COMMIT_COLUMN, CommitFolder, Delivery
from rillcast.storage.filesystem import FileSystem

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
ENVELOPE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_id bigint, msg_offset bigint, "
    f"msg_time timestamp, time_type int, headers {HEADERS_TYPE}"
)

EARLIEST = "earliest"
LATEST = "latest"

# EARLIEST, LATEST, or a mapping of partition to starting offset, where None means the earliest offset.
StartingOffsets = str | Mapping[int, int | None]

_TOPIC_PARTITION_COLUMNS = ["topic", "partition_id"]
# Hidden subdirectory of a commit that stores each partition's end offset for the next write.
_NUMBERING = "_numbering"
# Maximum number of starting-offset lower bounds to push down to the Parquet reader.
_MAX_PUSHDOWN_BOUNDS = 32


class Topic(ABC):
    """Base class for topics. A ``name`` of None refers to all topics in the cluster or directory."""

    def __init__(self, spark: SparkSession, name: str | None):
        self.spark = spark
        self.name = name

    @property
    def destination(self) -> str | None:
        """The default topic for messages that do not specify one."""
        return self.name

    @abstractmethod
    def scan(self) -> DataFrame:
        """Read all retained records as a batch."""

    @abstractmethod
    def subscribe(
        self, start: StartingOffsets, fail_on_data_loss: bool, checkpoint: str | None
    ) -> DataFrame:
        """Read records as a stream; see :func:`read_topic`."""

    @abstractmethod
    def send(
        self, messages: DataFrame, order: Sequence[str], delivery: Delivery | None
    ) -> bool:
        """Append rows of ``topic``, ``key``, ``value`` and ``headers``; see :func:`publish_keyed`."""


class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector, with at-least-once write semantics.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    # The connector's sentinel for "earliest" in per-partition starting offsets.
    _EARLIEST_OFFSET = -2

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str | None,
        options: Mapping | None = None,
    ):
        super().__init__(spark, name)
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def scan(self) -> DataFrame:
        return self._envelope(
            self.spark.read.format("kafka").options(**self._reader_options()).load()
        )

    def subscribe(
        self, start: StartingOffsets, fail_on_data_loss: bool, checkpoint: str | None
    ) -> DataFrame:
        if not isinstance(start, str):
            if self.name is None:
                raise ValueError("starting offsets per partition need a topic name")
            offsets = {
                p: self._EARLIEST_OFFSET if offset is None else offset
                for p, offset in start.items()
            }
            start = json.dumps({self.name: offsets})
        reader = self.spark.readStream.format("kafka").options(
            **self._reader_options(),
            startingOffsets=start,
            failOnDataLoss=fail_on_data_loss,
        )
        return self._envelope(reader.load())

    def send(
        self, messages: DataFrame, order: Sequence[str], delivery: Delivery | None
    ) -> bool:
        if order:
            # Kafka only preserves order per producer, so all messages for a key must be sent from the same task.
            null_key_salt = F.when(F.isnull("key"), F.xxhash64("value", *order))
            messages = messages.repartition(
                "topic", "key", null_key_salt
            ).sortWithinPartitions(*order)
        writer = messages.select("topic", "key", "value", "headers").write.format(
            "kafka"
        )
        writer.options(**self._options).mode("append").save()
        return True

    def _reader_options(self) -> dict:
        subscription = (
            {"subscribePattern": ".*"}
            if self.name is None
            else {"subscribe": self.name}
        )
        return {**self._options, **subscription, "includeHeaders": True}

    @staticmethod
    def _envelope(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            "topic",
            "bigint(partition) AS partition_id",
            "offset AS msg_offset",
            "timestamp AS msg_time",
            "timestampType AS time_type",
            "headers",
        )


class FolderTopic(Topic):
    """A topic stored as Parquet files of message envelopes. Writes are atomic, and idempotent per write ID.

    A directory supports one writer at a time and may hold several topics; the default topic is the directory name.
    ``path`` may also be a stored capture, either a file or a directory. ``options`` are passed to Spark's file source,
    for example ``maxBytesPerTrigger``. All writers of a topic must use the same number of ``partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        options: Mapping | None = None,
        partitions: int = 8,
    ):
        super().__init__(spark, name)
        self.commits = CommitFolder(spark, path)
        self._options = build_stream_options(spark, SUBFOLDERS | dict(options or {}))
        self._partitions = partitions

    @property
    def destination(self) -> str:
        return self.name or self.commits.root.rsplit("/", 1)[-1]

    def scan(self) -> DataFrame:
        return self._own(self._load(self.spark.read))

    def subscribe(
        self, start: StartingOffsets, fail_on_data_loss: bool, checkpoint: str | None
    ) -> DataFrame:
        if checkpoint is None:
            skip_spec = self._skipped(start, fail_on_data_loss)
        else:
            fs = FileSystem(self.spark, checkpoint)
            subscription_path = f"{checkpoint}/subscription.json"
            if not fs.exists(subscription_path):
                fs.write_json(
                    subscription_path, self._skipped(start, fail_on_data_loss)
                )
            skip_spec = fs.read_json(subscription_path)

        records = self._own(self._load(self.spark.readStream))
        if "through_commit" in skip_spec:
            is_new_file = ~F.col("_metadata.file_path").isin(skip_spec.get("files", []))
            return records.filter(
                F.coalesce(
                    _extract_commit_number() > skip_spec["through_commit"], is_new_file
                )
            )
        if skip_spec.get("before_offsets"):
            return records.filter(build_offset_filter(skip_spec["before_offsets"]))
        return records

    def send(
        self, messages: DataFrame, order: Sequence[str], delivery: Delivery | None
    ) -> bool:
        # The hash depends only on the message, so a recomputed task assigns it to the same partition.
        partition_hash = F.when(F.isnull("key"), F.xxhash64("value", *order)).otherwise(
            F.xxhash64("key")
        )
        partitioned_df = messages.withColumn(
            "partition_id", F.pmod(partition_hash, self._partitions)
        )
        return (
            self.commits.add(
                lambda path: self._append(partitioned_df, order, path), delivery
            )
            is not None
        )

    def _append(self, df: DataFrame, order: Sequence[str], path: str) -> None:
        """Write messages with offsets that continue from each partition's end offset.

        Messages are staged once, inside the pending commit's directory.
        """
        numbering_path = f"{path}/{_NUMBERING}"
        assign_row_numbers(
            df,
            _TOPIC_PARTITION_COLUMNS,
            order,
            "msg_offset",
            numbering_path,
            self._end_offsets(),
        ).selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            *_TOPIC_PARTITION_COLUMNS,
            "msg_offset",
            "now() AS msg_time",
            "1 AS time_type",
            "headers",
        ).write.mode(
            "append"
        ).parquet(
            path
        )
        self.commits.files.remove(f"{numbering_path}/rows")

    def _end_offsets(self) -> DataFrame | None:
        """Return each partition's ``next`` offset from the latest commit, falling back to a scan of the records."""
        latest_commit = self.commits.latest()
        if latest_commit and self.commits.files.exists(
            numbering_path := f"{latest_commit.path}/{_NUMBERING}"
        ):
            return read_next_row_numbers(
                self.spark, numbering_path, "topic string, partition_id bigint"
            )
        if self.commits.files.names(self.commits.root):
            return (
                self._load(self.spark.read)
                .groupBy(*_TOPIC_PARTITION_COLUMNS)
                .agg(F.expr("max(msg_offset) + 1 AS next"))
            )
        return None

    def _captured_files(self) -> list[str]:
        """List the data files that do not belong to any commit."""
        if all(
            name.startswith(f"{COMMIT_COLUMN}=")
            for name in self.commits.files.names(self.commits.root)
        ):
            return []
        files_df = (
            self._load(self.spark.read)
            .filter(_extract_commit_number().isNull())
            .select("_metadata.file_path")
        )
        return [path for (path,) in files_df.distinct().collect()]

    def _skipped(self, start: StartingOffsets, fail_on_data_loss: bool) -> dict:
        """Return the commits, files or offsets that a new subscription starting at ``start`` must skip."""
        if start == EARLIEST:
            return {}
        if start == LATEST:
            latest_commit = self.commits.latest()
            return {
                "through_commit": latest_commit.number if latest_commit else -1,
                "files": self._captured_files(),
            }
        explicit_offsets = {
            partition: offset
            for partition, offset in start.items()
            if offset is not None
        }
        if fail_on_data_loss:
            positions = create_report_df(
                self.spark,
                explicit_offsets.items(),
                "partition_id bigint, position bigint",
            )
            find_lost_offsets(
                self.scan(),
                positions.withColumn("reader_name", F.lit("this subscriber")),
                strict=True,
            )
        return {"before_offsets": explicit_offsets}

    def _load(self, reader: Reader) -> DataFrame:
        if not self.commits.files.exists(self.commits.root):
            self.commits.files.make_folder(self.commits.root)
        return (
            reader.schema(ENVELOPE_SCHEMA)
            .options(**self._options)
            .parquet(self.commits.root)
        )

    def _own(self, records: DataFrame) -> DataFrame:
        return (
            records
            if self.name is None
            else records.filter(F.col("topic") == self.name)
        )


def _extract_commit_number() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", rf"/{COMMIT_COLUMN}=(\d+)/[^/]+\z", 1
    ).try_cast("bigint")


def build_offset_filter(offsets: Mapping[int | str, int]) -> Column:
    """Build a predicate that keeps records at or after their partition's offset, and all of any unlisted partition.

    The map lookup is the exact filter. The simple comparisons before it match a superset of those records and
    can be pushed down to skip Parquet row groups.
    """
    positions = sorted(
        (offset, int(partition)) for partition, offset in offsets.items()
    )
    partition = F.col("partition_id")
    offset = F.col("msg_offset")
    pushdown_filter = ~partition.isin([partition_id for _, partition_id in positions])
    group_size = -(-len(positions) // _MAX_PUSHDOWN_BOUNDS)
    for group_start in range(0, len(positions), group_size):
        group = positions[group_start : group_start + group_size]
        pushdown_filter |= partition.isin(
            [partition_id for _, partition_id in group]
        ) & (offset >= group[0][0])
    offsets_by_partition = F.from_json(
        F.lit(json.dumps(offsets)), "map<string, bigint>"
    )
    starting_offset = F.try_element_at(offsets_by_partition, partition.cast("string"))
    return pushdown_filter & (offset >= F.coalesce(starting_offset, offset))


def open_topic(
    spark: SparkSession, address: str, options: Mapping | None = None
) -> Topic:
    """Open ``kafka://HOST:PORT/NAME`` or ``FOLDER#NAME``. Omit the name to open all topics at that address.

    Directory-backed topics accept a ``partitions`` option, which sets the number of topic partitions to write to.
    """
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name or None, options)
    path, _, name = address.partition("#")
    options = dict(options or {})
    partition_kwargs = (
        {"partitions": int(options.pop("partitions"))}
        if "partitions" in options
        else {}
    )
    return FolderTopic(spark, path, name or None, options, **partition_kwargs)


def read_topic(
    topic: Topic,
    starting_offsets: StartingOffsets = LATEST,
    fail_on_data_loss: bool = True,
    checkpoint: str | None = None,
) -> DataFrame:
    """Subscribe to a topic, starting from the latest offsets by default.

    ``starting_offsets`` applies only to a job's first run; later runs resume from its ``checkpoint``. Unless
    ``fail_on_data_loss`` is disabled, records missing from a requested offset onward raise an error.
    """
    if isinstance(starting_offsets, str) and starting_offsets not in (EARLIEST, LATEST):
        raise ValueError(f"unknown starting position {starting_offsets!r}")
    return topic.subscribe(starting_offsets, fail_on_data_loss, checkpoint)


def publish_keyed(
    df: DataFrame,
    key: ColumnOrName | None,
    value: ColumnOrName,
    target: Topic,
    *,
    topic: ColumnOrName | None = None,
    order: Sequence[str] = (),
    headers: Column | None = None,
    delivery: Delivery | None = None,
) -> bool:
    """Publish each row of a batch DataFrame as a message, and raise if any send fails.

    Messages with the same key go to the same partition, sorted by ``order``. The ``topic`` column routes each row
    to a topic in the target's cluster or directory. Returns False if the target has already committed the write ID
    given as ``delivery``.
    """
    if topic is None and target.destination is None:
        raise ValueError("name the topic either on the target or in a column")
    sort_keys = {f"order_{position}": name for position, name in enumerate(order)}
    messages = df.select(
        (F.lit(target.destination) if topic is None else as_column(topic)).alias(
            "topic"
        ),
        (F.expr("binary(NULL)") if key is None else encode_utf8(key)).alias("key"),
        encode_utf8(value).alias("value"),
        (F.expr(f"cast(NULL AS {HEADERS_TYPE})") if headers is None else headers).alias(
            "headers"
        ),
        *(F.col(name).alias(alias) for alias, name in sort_keys.items()),
    )
    return target.send(messages, list(sort_keys), delivery)
