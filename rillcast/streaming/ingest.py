"""Ingestion jobs that load rows into tables, quarantine invalid rows and split training from holdout data."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillcast.operators.parsing import EVENT_FIELDS, RECORD_ID_COLUMNS, validate_records
from rillcast.operators.splitting import (
    HOLDOUT,
    DEFAULT_SPLIT_SEED,
    TRAIN,
    DEFAULT_SPLIT_WEIGHTS,
    split_train_holdout,
)
from rillcast.operators.weather import validate_weather
from rillcast.session import cached, footer_counts
from rillcast.sources.files import WEATHER_SCHEMA, read_csv_stream
from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger, fan_out
from rillcast.streaming.sinks import append_events, write_batches, write_console

log = logging.getLogger(__name__)


def _append_valid_and_rejected(
    get_counts: Callable[[], dict[str, int]],
    valid: tuple[Table, DataFrame],
    rejected: tuple[Table, DataFrame],
    write_id: Delivery | None,
) -> None:
    """Append a cached batch's valid and rejected rows to their tables, verifying row counts before each commit.

    ``get_counts`` returns the batch's ``total`` and ``faults`` counts. It is called only after a write has run.
    """
    (valid_table, valid_df), (quarantine_table, rejected_df) = valid, rejected
    quarantine_table.merge(
        rejected_df, write_id, expect_rows=lambda: get_counts()["faults"]
    )
    if valid_table.merge(
        valid_df,
        write_id,
        expect_rows=lambda: get_counts()["total"] - get_counts()["faults"],
    ):
        log.info("rejected %(faults)d of %(total)d rows", get_counts())


def quarantine_lines(
    records: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Append valid sensor events to a table, and quarantine invalid records with their raw bytes and reason."""

    def route_batch(batch_df: DataFrame, write_id: Delivery) -> bool:
        with cached(batch_df), footer_counts(batch_df.sparkSession):
            # Whichever write runs first collects the metrics for the whole batch.
            observation = Observation()
            observed_df = batch_df.observe(
                observation,
                F.expr("count(*) AS total"),
                F.expr("count(reason) AS faults"),
            )
            valid_df = observed_df.filter("reason IS NULL").select(
                *RECORD_ID_COLUMNS, *EVENT_FIELDS
            )
            rejected_df = observed_df.filter("reason IS NOT NULL").select(
                *RECORD_ID_COLUMNS, "raw.*", "reason"
            )
            _append_valid_and_rejected(
                lambda: observation.get,
                (valid_table, valid_df),
                (quarantine_table, rejected_df),
                write_id,
            )
        return True

    return write_batches(
        validate_records(records), route_batch, "append", checkpoint, trigger
    )


def quarantine_weather(
    df: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    write_id: Delivery | None = None,
) -> None:
    """Append a batch's valid weather rows to a typed table, and quarantine the rest with the rules they violate."""
    with cached(validate_weather(df)) as validated_df:
        valid_df = validated_df.filter("size(rules) = 0").drop("raw", "rules")
        rejected_df = validated_df.filter("size(rules) > 0").select("raw.*", "rules")
        # An Observation in the caller's session would prevent MLlib from serialising its models afterwards.
        counts = {"total": validated_df.count(), "faults": rejected_df.count()}
        _append_valid_and_rejected(
            lambda: counts,
            (valid_table, valid_df),
            (quarantine_table, rejected_df),
            write_id,
        )


def ingest_weather(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> Job:
    """Stream weather CSV files from ``input_dir`` into a table of string columns and to the console."""
    return write_console(
        read_csv_stream(spark, input_dir, WEATHER_SCHEMA),
        "append",
        checkpoint,
        trigger,
        table,
    )


def split_stream(
    df: DataFrame,
    output_dir: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SPLIT_SEED,
    key: str = "row_id",
) -> Job:
    """Append each row of a stream to ``output_dir/train`` or ``output_dir/holdout``."""

    def append_split(name: str, split_df: DataFrame, branch_checkpoint: str) -> Job:
        return append_events(
            split_df.filter(F.col("split") == name),
            f"{output_dir}/{name}",
            branch_checkpoint,
            trigger,
        )

    branches = {name: partial(append_split, name) for name in (TRAIN, HOLDOUT)}
    return fan_out(split_train_holdout(df, weights, seed, key), branches, checkpoint)
