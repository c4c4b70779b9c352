"""Stateless streaming jobs that forward messages from a source to a sink."""

from rillcast.operators.parsing import (
    ARRIVAL_ORDER,
    decode_key_value,
    event_to_json,
    parse_events,
)
from rillcast.sources.files import read_lines
from rillcast.sources.topics import EARLIEST, LATEST, StartingOffsets, Topic, read_topic
from rillcast.storage.tables import Table
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import write_console, write_topic


def view_topic(
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    starting_offsets: StartingOffsets = LATEST,
    transcript: Table | None = None,
) -> Job:
    """Print a preview of a topic's keys and values as text. If given, ``transcript`` receives every record."""
    records_df = read_topic(topic, starting_offsets, checkpoint=checkpoint)
    return write_console(
        decode_key_value(records_df), "append", checkpoint, trigger, transcript
    )


def publish_file_lines(
    input_dir: str,
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    **options
) -> Job:
    """Publish each line of the text files arriving in ``input_dir`` as a keyless message, in bounded micro-batches."""
    return write_topic(
        read_lines(target.spark, input_dir, **options),
        "value",
        target,
        "append",
        checkpoint,
        trigger,
    )


def relay_as_json(
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    starting_offsets: StartingOffsets = EARLIEST,
    preserve_order: bool = False,
) -> Job:
    """Republish sensor lines as JSON events, keyed by sensor ID.

    With ``preserve_order``, each micro-batch publishes a sensor's events in arrival order, at the cost of a sort.
    """
    records_df = read_topic(
        source, starting_offsets, fail_on_data_loss=False, checkpoint=checkpoint
    )
    events_df = parse_events(records_df, keep=ARRIVAL_ORDER)
    sort_columns = ARRIVAL_ORDER if preserve_order else ()
    return write_topic(
        events_df,
        event_to_json(),
        target,
        "append",
        checkpoint,
        trigger,
        key="id",
        order=sort_columns,
    )
