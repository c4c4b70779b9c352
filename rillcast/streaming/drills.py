"""Fault injection for testing how a job recovers from outages."""

import sys
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from rillcast.sources.topics import StartingOffsets, Topic
from rillcast.storage.commits import Delivery
from rillcast.streaming.writers import RowWriter

# Pickle writers by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailOnceTopic(Topic):
    """A topic wrapper that raises ``ConnectionError`` on the first attempt to send the given micro-batch."""

    def __init__(self, topic: Topic, trigger_number: int):
        super().__init__(topic.spark, topic.name)
        self._topic = topic
        self._outage: int | None = trigger_number

    @property
    def destination(self) -> str | None:
        return self._topic.destination

    def scan(self) -> DataFrame:
        return self._topic.scan()

    def subscribe(
        self, offsets: StartingOffsets, fail_on_data_loss: bool, checkpoint: str | None
    ) -> DataFrame:
        return self._topic.subscribe(offsets, fail_on_data_loss, checkpoint)

    def send(
        self, messages: DataFrame, order_by: Sequence[str], write_id: Delivery | None
    ) -> bool:
        if write_id and write_id.number == self._outage:
            self._outage = None
            raise ConnectionError("recovery drill: the topic is unreachable")
        return self._topic.send(messages, order_by, write_id)


class FailOnceWriter:
    """A writer wrapper that raises ``ConnectionError`` when a row matches the given column values."""

    def __init__(self, writer: RowWriter, fail_on_values: Mapping[str, object]):
        self._writer = writer
        self._values = dict(fail_on_values)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return self._writer.open(partition_id, epoch_id)

    def process(self, row: Row) -> None:
        if all(row[name] == value for name, value in self._values.items()):
            raise ConnectionError("recovery drill: the connection has dropped")
        self._writer.process(row)

    def close(self, error: Exception | None) -> None:
        self._writer.close(error)
