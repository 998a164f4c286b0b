"""Null-safe sums for reports: nulls are ignored, and an empty sum is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def sum_counts(amount: Column | str) -> Column:
    """Sum integer values, such as row counts, item counts or points."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum retail values as an exact decimal."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
