"""Query optimizer helpers for expression evaluation and broadcast joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName

MAX_BROADCAST_BYTES = 32 * 2**20


def evaluate_once(*columns: ColumnOrName) -> Column:
    """Wrap named expressions in a generator so that each is evaluated once per row.

    Predicate pushdown inlines an expression into every filter on its result, which would repeat expensive parsing.
    A generator acts as an optimization barrier, so it also prevents pruning of any of these columns that go unused.
    """
    return F.inline(F.array(F.struct(*columns)))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits in ``max_bytes``; otherwise leave it for a shuffle join.

    Adaptive query execution makes the same choice, but only after shuffling the other side of the join.
    """
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df
