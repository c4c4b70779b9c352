"""Column expressions for full documents, with near-linear cost in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK_SIZE = 256


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark otherwise re-evaluates an expression at each reference, and per element inside ``transform`` or ``filter``.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array_repeat(F.lit(0), 0)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of non-negative integers, under addition or ``greatest``.

    Appending to an array copies it, so the scan runs in blocks and carries each block's total forward.
    """

    def scan(array: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(array, F.array(F.lit(0)).cast("array<int>"), accumulate)

    def scan_blocks(array: Column) -> Column:
        block_indices = index_range(
            F.ceil(F.size(array) / _SCAN_BLOCK_SIZE).cast("int")
        )
        return F.transform(
            block_indices,
            lambda i: scan(F.slice(array, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return let(
            carries,
            lambda carry: F.flatten(
                F.transform(blocks, lambda block, i: apply_carry(block, carry[i]))
            ),
        )

    return F.concat(F.array(F.lit(0)), let(let(values, scan_blocks), merge_blocks))
