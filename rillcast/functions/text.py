"""Decoding, splitting and formatting of message text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName, as_column


def decode_utf8(column: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(column).cast("string"))


def encode_utf8(column: ColumnOrName) -> Column:
    """Cast a value to string and encode it as UTF-8. Binary values pass through unchanged."""
    return as_column(column).cast("string").cast("binary")


def split_tokens(column: ColumnOrName, sep: str = ",") -> Column:
    """Split text on the literal delimiter ``sep``, even inside quotes. Empty tokens are preserved."""
    if not sep:
        raise ValueError("the separator must not be empty")
    return F.split(column, re.escape(sep))


def extract_fields(tokens: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Map tokens to named columns by position. Missing tokens become null and extra tokens are dropped."""
    return [F.get(tokens, position).alias(name) for position, name in enumerate(names)]


def format_message(
    columns: Sequence[ColumnOrName], sep: str = ":", null: str = "null"
) -> Column:
    """Concatenate values into a message such as ``Door:12``, using ``null`` as the placeholder for missing values."""
    placeholder = F.lit(null)
    return F.concat_ws(
        sep, *(F.coalesce(as_column(c).cast("string"), placeholder) for c in columns)
    )
