"""The command line: ``python -m rillcast COMMAND``, or ``spark-submit rillcast/__main__.py COMMAND``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rillcast import plans
from rillcast.modeling.scoring import as_pipeline, score_stream
from rillcast.modeling.selection import Selection, select_model
from rillcast.modeling.store import ModelStore
from rillcast.modeling.weather import (
    SEARCH_SECONDS,
    SNOW_FEATURES,
    SNOWFALL,
    search_weather_files,
)
from rillcast.session import build_session
from rillcast.sources.files import WEATHER_COLUMNS, read_csv_stream, build_string_schema
from rillcast.sources.topics import (
    EARLIEST,
    LATEST,
    StartingOffsets,
    Topic,
    open_topic,
    publish_keyed,
    read_topic,
)
from rillcast.storage.tables import Table
from rillcast.streaming import counts, ingest, relays
from rillcast.streaming.archive import archive_events, compact_archive
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, every, supervise
from rillcast.streaming.live.counts import (
    SensorCounts,
    WindowCounts,
    append_closed_windows,
)
from rillcast.streaming.live.latest import (
    DistinctEvents,
    LatestValues,
    SensorStates,
    SiteTotals,
)
from rillcast.streaming.live.sketches import (
    ActiveSensors,
    DailySensors,
    HeavySensors,
    TypeSamples,
)
from rillcast.streaming.live.timelines import Alarms, Confirmations, Sessions, Silences

Arguments = argparse.Namespace

LIVE_TABLES = {
    "active-sensors": ActiveSensors,
    "alarms": Alarms,
    "daily-sensors": DailySensors,
    "distinct-events": DistinctEvents,
    "fume-heat": partial(Confirmations, leader="Fume", follower="Heat"),
    "heavy-sensors": HeavySensors,
    "hourly-counts": WindowCounts,
    "latest-values": LatestValues,
    "samples": TypeSamples,
    "sensor-counts": SensorCounts,
    "sensor-states": SensorStates,
    "sessions": Sessions,
    "silences": Silences,
    "site-totals": SiteTotals,
}


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find every function of ``(spark, data_dir)`` in :mod:`rillcast.plans`, by name."""
    listed = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(found.name) for found in listed]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def _topic(spark: SparkSession, args: Arguments, address: str) -> Topic:
    return open_topic(
        spark, address, dict(option.split("=", 1) for option in args.option)
    )


def _read_source_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_topic(
        _topic(spark, args, args.source), args.start, checkpoint=args.checkpoint
    )


def count(spark: SparkSession, args: Arguments) -> Job:
    """Count a topic's sensor events per type, publish type:total on every trigger, and print the events."""
    source = _topic(spark, args, args.source)
    target = _topic(spark, args, args.target)
    return counts.count_sensor_types(
        source, target, args.checkpoint, args.trigger, args.start
    )


def count_distinct(spark: SparkSession, args: Arguments) -> Job:
    """Publish type:total on every trigger, counting a redelivered event only once."""
    target = _topic(spark, args, args.target)
    return counts.count_distinct_events(
        _read_source_records(spark, args), target, args.checkpoint, args.trigger
    )


def count_windows(spark: SparkSession, args: Arguments) -> Job:
    """Append each type's ten-minute counts to a Parquet folder, once the watermark has closed their window."""
    return append_closed_windows(
        _read_source_records(spark, args), args.output, args.checkpoint, args.trigger
    )


def view(spark: SparkSession, args: Arguments) -> Job:
    """Print a topic's keys and values."""
    return relays.view_topic(
        _topic(spark, args, args.source), args.checkpoint, args.trigger, args.start
    )


def ship(spark: SparkSession, args: Arguments) -> Job:
    """Publish each line of the text files that land in a folder."""
    return relays.publish_file_lines(
        args.folder, _topic(spark, args, args.target), args.checkpoint, args.trigger
    )


def chain(spark: SparkSession, args: Arguments) -> Job:
    """Ship a folder's lines to one topic, count them, publish the counts to another, and print those."""
    lines = _topic(spark, args, args.via)
    totals = _topic(spark, args, args.target)
    return counts.count_files(args.folder, lines, totals, args.checkpoint, args.trigger)


def relay(spark: SparkSession, args: Arguments) -> Job:
    """Republish a topic's sensor lines as JSON, keyed by sensor."""
    source = _topic(spark, args, args.source)
    target = _topic(spark, args, args.target)
    return relays.relay_as_json(
        source, target, args.checkpoint, args.trigger, args.start, args.ordered
    )


def archive(spark: SparkSession, args: Arguments) -> Job:
    """Append a topic's sensor events to a folder of CSV files."""
    return archive_events(
        _topic(spark, args, args.source),
        args.archive,
        args.checkpoint,
        args.trigger,
        args.start,
    )


def quarantine(spark: SparkSession, args: Arguments) -> Job:
    """Append a topic's sound sensor lines to one table and its faulty ones to another."""
    tables = Table(spark, args.table), Table(spark, args.quarantine)
    return ingest.quarantine_lines(
        _read_source_records(spark, args), *tables, args.checkpoint, args.trigger
    )


def follow(spark: SparkSession, args: Arguments) -> Job:
    """Keep a live table current from a topic."""
    return LIVE_TABLES[args.kind](spark, args.table).follow(
        _read_source_records(spark, args), args.checkpoint, args.trigger
    )


def ingest_weather(spark: SparkSession, args: Arguments) -> Job:
    """Load the weather CSV files that land in a folder into a table."""
    return ingest.ingest_weather(
        spark, args.folder, Table(spark, args.table), args.checkpoint, args.trigger
    )


def score(spark: SparkSession, args: Arguments) -> Job:
    """Score the CSV files that land in a folder with a saved model."""
    rows = read_csv_stream(spark, args.folder, build_string_schema(args.fields))
    return score_stream(
        rows, args.models, args.model_id, args.output, args.checkpoint, args.trigger
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the rows of a Parquet table as messages."""
    rows = _table(spark, args.table)
    target = _topic(spark, args, args.target)
    publish_keyed(
        rows, args.key, args.value, target, topic=args.topic_column, order=args.order
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the new files of a CSV archive into a Parquet table organised by event day."""
    compact_archive(spark, args.archive, args.table).wait()


def search(spark: SparkSession, args: Arguments) -> None:
    """Search weather CSV files for a model, print the leaderboard and the leader, and save the leader."""
    options = _search_options(spark, args) | {"predictions": args.predictions}
    _print_selection_summary(
        search_weather_files(spark, args.folder, args.models, args.label, **options),
        args,
    )


def search_table(spark: SparkSession, args: Arguments) -> None:
    """Search any table for a model of a numeric or a categorical label, report it and save it."""
    options = _search_options(spark, args) | {
        "categorical": args.categorical,
        "numbers": args.numbers,
    }
    selection = select_model(
        _table(spark, args.table),
        args.label,
        args.features,
        args.models,
        args.key,
        **options,
    )
    if args.predictions:
        selection.holdout_predictions().write.parquet(args.predictions)
    _print_selection_summary(selection, args)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write a saved model as a plain MLlib pipeline, which scores raw rows without this package."""
    as_pipeline(ModelStore(spark, args.models).load(args.model_id)).save(args.output)


def show(spark: SparkSession, args: Arguments) -> None:
    """Read a table that a job has written; give the kind of a live table."""
    _write_or_show(
        (
            LIVE_TABLES[args.kind](spark, args.table).read()
            if args.kind
            else _table(spark, args.table)
        ),
        args,
    )


def plan(spark: SparkSession, args: Arguments) -> None:
    """Run a plan over a data folder."""
    _write_or_show(discover_plans()[args.name](spark, args.data), args)


def _table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that a job has written, or else any Parquet folder."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _search_options(spark: SparkSession, args: Arguments) -> dict:
    journal = ModelStore(spark, args.journal) if args.journal else None
    return {
        "metric": args.metric,
        "max_runtime_secs": args.seconds,
        "max_models": args.max_models,
        "journal": journal,
    }


def _print_selection_summary(selection: Selection, args: Arguments) -> None:
    for table in (selection.leaderboard, selection.leader):
        table.show(table.count(), truncate=False)
    print(f"Saved {selection.model_id} in {args.models}")


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _starting_offsets(text: str) -> StartingOffsets:
    if text in (EARLIEST, LATEST):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


# What each option means, whichever command takes it. Those without a default are required.
_OPTIONS = {
    "source": {
        "help": "the topic to read: kafka://HOST:PORT/NAME, FOLDER or FOLDER#NAME"
    },
    "target": {"help": "the topic to write: kafka://HOST:PORT/NAME or FOLDER"},
    "via": {"help": "the topic that carries the lines"},
    "option": {
        "help": "KEY=VALUE for Spark's connector; may be repeated",
        "action": "append",
        "default": [],
    },
    "start": {
        "help": 'earliest, latest or {"PARTITION": OFFSET}',
        "type": _starting_offsets,
        "default": EARLIEST,
    },
    "checkpoint": {"help": "the folder from which the job resumes"},
    "every": {
        "help": "keep running with this period, such as '10 seconds', even when caught up",
        "default": None,
    },
    "restarts": {
        "help": "how many failures to recover from",
        "type": int,
        "default": 0,
    },
    "folder": {"help": "the folder in which files land"},
    "archive": {"help": "the folder of the CSV archive"},
    "table": {"help": "the folder of the table"},
    "quarantine": {"help": "the folder of the table of faulty records"},
    "kind": {"help": "the kind of live table", "choices": LIVE_TABLES},
    "key": {"help": "the column of keys", "default": None},
    "value": {"help": "the column of message values"},
    "order": {
        "help": "the columns that order each key's messages",
        "nargs": "*",
        "default": [],
    },
    "topic-column": {
        "help": "a column that names each message's topic",
        "default": None,
    },
    "models": {"help": "the folder of saved models"},
    "model-id": {"help": "the id under which a search saved its leader"},
    "label": {"help": "the column to predict", "default": SNOWFALL},
    "features": {
        "help": "the columns to predict it from",
        "nargs": "+",
        "default": SNOW_FEATURES,
    },
    "numbers": {
        "help": "the text columns that hold numbers; other text is a category",
        "nargs": "*",
        "default": [],
    },
    "predictions": {
        "help": "a new folder for the rows set aside, with their predictions",
        "default": None,
    },
    "ordered": {
        "help": "keep each sensor's events in order of arrival",
        "action": "store_true",
        "default": False,
    },
    "categorical": {
        "help": "the label names classes",
        "action": "store_true",
        "default": False,
    },
    "fields": {
        "help": "the fields of the files, in order",
        "nargs": "+",
        "default": WEATHER_COLUMNS,
    },
    "metric": {
        "help": "rmse, mae or r2; for classes auc, aucpr, log_loss or accuracy",
        "default": None,
    },
    "max-models": {
        "help": "how many models to try at most",
        "type": int,
        "default": None,
    },
    "journal": {
        "help": "a folder of finished models, from which the search resumes",
        "default": None,
    },
    "seconds": {
        "help": "the time budget of the search",
        "type": float,
        "default": SEARCH_SECONDS,
    },
    "data": {"help": "the folder of captured tables"},
    "output": {"help": "the folder for the result"},
    "rows": {
        "help": "how many rows to print if there is no output folder",
        "type": int,
        "default": 20,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rillcast", description="Sensor streams and model selection on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *options: str, **defaults) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in options:
            settings = _OPTIONS[name] | (
                {"default": defaults[name]} if name in defaults else {}
            )
            if settings.get("default"):
                settings["help"] += " (default: %(default)s)"
            command.add_argument(
                f"--{name}", required="default" not in settings, **settings
            )
        return command

    job = ("checkpoint", "every", "restarts")
    subscriber = ("source", "start", "option", *job)
    add(count, *subscriber, "target", start=LATEST)
    add(count_distinct, *subscriber, "target")
    add(count_windows, *subscriber, "output")
    add(view, *subscriber, start=LATEST)
    add(publish, "table", "target", "key", "value", "order", "topic-column", "option")
    add(ship, "folder", "target", "option", *job)
    add(chain, "folder", "via", "target", "option", *job)
    add(relay, *subscriber, "target", "ordered")
    add(archive, *subscriber, "archive")
    add(compact, "archive", "table")
    add(quarantine, *subscriber, "table", "quarantine")
    add(follow, *subscriber, "kind", "table")
    add(show, "table", "kind", "output", "rows", kind=None, output=None)
    add(ingest_weather, "folder", "table", *job)
    searching = ("label", "models", "metric", "seconds", "max-models", "journal")
    add(search, "folder", "predictions", *searching)
    add(
        search_table,
        "table",
        "features",
        "numbers",
        "key",
        "categorical",
        "predictions",
        *searching,
    )
    add(score, "folder", "fields", "models", "model-id", "output", *job)
    add(export, "models", "model-id", "output")
    planning = add(plan, "data", "output", "rows", output=None)
    planning.add_argument(
        "name", choices=discover_plans(), metavar="NAME", help="one of the plans below"
    )
    planning.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in sorted(discover_plans().items())
    )
    planning.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rillcast").setLevel(logging.INFO)
    spark = spark or build_session(f"rillcast {args.run.__name__}", args.master)
    if "checkpoint" in args:
        args.trigger = every(args.every) if args.every else AVAILABLE_NOW
        supervise(lambda: args.run(spark, args), args.restarts)
    else:
        args.run(spark, args)
