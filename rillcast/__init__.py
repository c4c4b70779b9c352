"""Sensor event streaming and tabular model selection on PySpark. Exports the building blocks used by all jobs."""

from rillcast.functions.text import extract_fields, format_message, split_tokens
from rillcast.functions.times import parse_event_time
from rillcast.modeling.explain import describe_leader
from rillcast.modeling.frame import cached_training_frame, prepare_training_frame
from rillcast.modeling.scoring import score
from rillcast.modeling.search import leaderboard, save_leader, search_models
from rillcast.modeling.selection import select_model
from rillcast.modeling.store import ModelStore
from rillcast.operators.counting import count_by, with_event_time
from rillcast.operators.parsing import decode_key_value, parse_events
from rillcast.operators.splitting import split_train_holdout
from rillcast.session import build_session
from rillcast.sources.files import read_csv_stream, read_lines
from rillcast.sources.topics import open_topic, publish_keyed, read_topic
from rillcast.streaming.counts import resume_counts, running_counts
from rillcast.streaming.jobs import every, fan_out, supervise
from rillcast.streaming.sinks import (
    append_events,
    write_console,
    write_csv_stream,
    write_foreach,
    write_topic,
)

__all__ = [
    "ModelStore",
    "append_events",
    "build_session",
    "cached_training_frame",
    "count_by",
    "decode_key_value",
    "describe_leader",
    "every",
    "extract_fields",
    "fan_out",
    "format_message",
    "leaderboard",
    "open_topic",
    "parse_event_time",
    "parse_events",
    "prepare_training_frame",
    "publish_keyed",
    "read_csv_stream",
    "read_lines",
    "read_topic",
    "resume_counts",
    "running_counts",
    "save_leader",
    "score",
    "search_models",
    "select_model",
    "split_tokens",
    "split_train_holdout",
    "supervise",
    "with_event_time",
    "write_console",
    "write_csv_stream",
    "write_foreach",
    "write_topic",
]
