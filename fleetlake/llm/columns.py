"""Column expressions shared by the operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of non-negative ints with a leading 0.

    ``combine`` must be associative. Appending to an array copies it, so long arrays are scanned
    block by block.
    """

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(initial).cast("array<int>"), accumulate)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_from(prefixes: Column, blocks: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(
            bind(scan(totals, F.lit(0)), lambda prefixes: scan_from(prefixes, blocks))
        )

    return F.concat(
        F.array(F.lit(0)), bind(bind(numbers, split_into_blocks), scan_blocks)
    )
