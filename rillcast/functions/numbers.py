"""Strict numeric parsing and seeded hashing for deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName, as_column, quoted

HASH_RANGE = 2**32

# Spark's cast also accepts NaN, Infinity, hexadecimal floats and the suffixes "d" and "f", and is slow on invalid
# input. Only cast strings that contain a digit and consist solely of decimal literal characters and whitespace.
_DECIMAL_PATTERN = r"\A[-+. \t\n\x0B\f\r]*+[0-9][-+.0-9eE \t\n\x0B\f\r]*+\z"


def parse_number_sql(name: str) -> str:
    """Return the Spark SQL expression for :func:`parse_number`."""
    string_expr = f"cast({quoted(name)} AS string)"
    double_expr = f"try_cast(CASE WHEN {string_expr} RLIKE r'{_DECIMAL_PATTERN}' THEN {string_expr} END AS double)"
    # Modulo infinity preserves finite values and turns overflows into NaN. Adding zero normalises -0 to 0.
    return f"nanvl({double_expr} % double('inf') + 0D, NULL)"


def parse_number(name: str) -> Column:
    """Parse the named column as a finite double. Non-numeric markers such as ``T``, ``M`` and ``NaN`` become null."""
    return F.expr(parse_number_sql(name))


def parse_numbers(names: Sequence[str]) -> list[Column]:
    """Apply :func:`parse_number` to several columns, keeping their names."""
    return [F.expr(f"{parse_number_sql(name)} AS {quoted(name)}") for name in names]


def seeded_hash(key: ColumnOrName, seed: int) -> Column:
    """Hash a key and seed to a deterministic, uniformly distributed integer in ``[0, HASH_RANGE)``.

    Uses the first 32 bits of the MD5 of ``seed:key``, so the result can be reproduced in any database.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
