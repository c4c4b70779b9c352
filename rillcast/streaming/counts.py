"""Jobs that maintain a running count of sensor events per type and publish it on every trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillcast.operators.counting import count_by, with_event_time
from rillcast.operators.parsing import EVENT_FIELDS, parse_events
from rillcast.sources.topics import EARLIEST, LATEST, StartingOffsets, Topic, read_topic
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.jobs import (
    AVAILABLE_NOW,
    Job,
    Trigger,
    fan_out,
    start_in_stages,
)
from rillcast.streaming.relays import publish_file_lines, view_topic
from rillcast.streaming.sinks import write_batches, write_console
from rillcast.streaming.snapshots import publish_snapshot

# Starts a sink for a stream of events, given its checkpoint and trigger.
EventSink = Callable[[DataFrame, str, Trigger], Job]


def running_counts(events: DataFrame, keys: Sequence[str] = ("type",)) -> DataFrame:
    """Count events per key since the start of the stream, including late events and those without a timestamp."""
    return count_by(with_event_time(events), keys)


def write_snapshots(
    counts: DataFrame,
    keys: Sequence[str],
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Publish a full snapshot of the streaming counts on every trigger."""

    def publish_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        return publish_snapshot(batch_df, keys, target, write_id)

    return write_batches(counts, publish_batch, "complete", checkpoint, trigger)


def resume_counts(
    events: DataFrame,
    keys: Sequence[str],
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Publish running counts, resuming from the offsets and state in ``checkpoint`` if present."""
    return write_snapshots(
        running_counts(events, keys), keys, target, checkpoint, trigger
    )


def print_events(events: DataFrame, checkpoint: str, trigger: Trigger) -> Job:
    """Print the first events of each micro-batch to the console."""
    return write_console(events, "append", checkpoint, trigger)


def count_sensor_types(
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    starting_offsets: StartingOffsets = LATEST,
    detail: EventSink | None = print_events,
) -> Job:
    """Parse the sensor lines of ``source``, publish ``type:total`` to ``target``, and emit events to ``detail``.

    Lost offsets are tolerated. The two sinks run concurrently, and a failure of either stops the job.
    """
    records = read_topic(
        source, starting_offsets, fail_on_data_loss=False, checkpoint=checkpoint
    )
    branches = {
        "counts": lambda df, branch_checkpoint: resume_counts(
            df, ["type"], target, branch_checkpoint, trigger
        )
    }
    if detail:
        branches["detail"] = lambda df, branch_checkpoint: detail(
            df, branch_checkpoint, trigger
        )
    return fan_out(parse_events(records), branches, checkpoint)


def count_files(
    folder: str,
    lines: Topic,
    totals: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Run the full pipeline: publish text files to ``lines``, publish their counts to ``totals``, and display those."""
    stages = [
        lambda: publish_file_lines(folder, lines, f"{checkpoint}/ship", trigger),
        lambda: count_sensor_types(
            lines, totals, f"{checkpoint}/count", trigger, EARLIEST, detail=None
        ),
        lambda: view_topic(totals, f"{checkpoint}/view", trigger, EARLIEST),
    ]
    return start_in_stages(stages, trigger)


def backfill_and_count_events(
    history: DataFrame,
    records: DataFrame,
    target: Topic,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Count the events in ``history.line_text`` once, then publish those counts plus the running counts of ``records``.

    Records with a null key are excluded, since they are copies of the historical lines published to the topic.
    """
    history_table = Table(history.sparkSession, f"{checkpoint}/history")
    history_table.merge(
        count_by(parse_events(history, source="line_text"), ["type"]),
        Delivery("history", 0),
    )
    live_counts = count_by(
        parse_events(records.filter("msg_key IS NOT NULL")), ["type"]
    )

    def publish_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        combined_df = batch_df.selectExpr(
            "type", "0L AS history_total", "total AS live_total", "total"
        ).unionByName(
            history_table.read().selectExpr(
                "type", "total AS history_total", "0L AS live_total", "total"
            )
        )
        agg_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in ("history_total", "live_total", "total")
        ]
        return publish_snapshot(
            combined_df.groupBy("type").agg(*agg_exprs), ["type"], target, write_id
        )

    return write_batches(
        live_counts, publish_batch, "complete", f"{checkpoint}/live", trigger
    )


def count_distinct_events(
    records: DataFrame, target: Topic, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> Job:
    """Publish the ``total`` of distinct events and the number of ``duplicates`` per type, with no limit on lateness.

    ``dropDuplicates`` would shuffle every duplicate of an event to one task. Instead, duplicates are partially
    aggregated before the shuffle: the state tracks the first and last micro-batch in which each event appeared, and
    the event is new if they are the same. A second grouping set counts the records per type.
    """
    event_stats = (
        parse_events(records)
        .withColumn("trigger", F.current_timestamp())
        .groupingSets([list(EVENT_FIELDS), ["type"]], *EVENT_FIELDS)
        .agg(
            *map(
                F.expr,
                [
                    "grouping_id() = 0 AS is_event",
                    "min(trigger) = max(trigger) AS is_new",
                    "count(*) AS n",
                ],
            )
        )
    )

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("type").agg(
            F.expr("sum(total) AS total"), F.expr("max(records) AS records")
        )

    totals_table = Table(records.sparkSession, f"{checkpoint}/totals", merge_counts)

    def publish_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        changes = merge_counts(
            batch_df.selectExpr(
                "type", "int(is_event AND is_new) AS total", "n AS records"
            )
        )
        committed = totals_table.merge(changes, write_id)
        counts = totals_table.read().selectExpr(
            "type", "total", "records - total AS duplicates"
        )
        publish_snapshot(counts, ["type"], target, write_id)
        return committed

    return write_batches(
        event_stats,
        publish_batch,
        "update",
        f"{checkpoint}/seen",
        trigger,
        large_state=True,
    )
