"""Deduplication of versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order` columns of each key's maximum row by `order`; nulls sort first.

    Uses an aggregation, so each task shuffles one candidate per key regardless of duplicates.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_greatest"))
    return max_rows.select(*keys, "_greatest.*")
