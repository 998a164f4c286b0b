"""Column expression helpers for operators built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so the optimizer cannot inline it into downstream expressions."""
    return F.explode(F.array(value))


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of an array of non-negative integers, starting from 0.

    `merge` must be associative, such as a sum or a maximum. Appending to an array copies it, so
    the scan runs within blocks and then across them to stay fast on very long arrays.
    """

    def scan(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            items,
            initial,
            lambda acc, item: F.array_append(acc, merge(_last(acc), item)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SCAN_BLOCK)
        )
        return F.transform(
            starts, lambda start: scan(F.slice(items, start, SCAN_BLOCK))
        )

    def add_carry(block: Column, carry: Column) -> Column:
        return F.transform(_drop_last(block), lambda item: merge(carry, item))

    def combine_blocks(blocks: Column) -> Column:
        return F.flatten(
            F.zip_with(blocks, _drop_last(scan(F.transform(blocks, _last))), add_carry)
        )

    return let(let(values, scan_blocks), combine_blocks)


def offsets(lengths: Column) -> Column:
    """Return the start offsets of consecutive segments with the given lengths."""
    return exclusive_scan(lengths, lambda acc, length: acc + length)


def _last(items: Column) -> Column:
    return F.element_at(items, -1)


def _drop_last(items: Column) -> Column:
    return F.slice(items, 1, F.size(items) - 1)
