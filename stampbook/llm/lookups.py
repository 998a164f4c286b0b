"""Helpers for joining operator results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import salted_join

# A hash table of this many 64-bit ids takes about 64 MB.
BROADCAST_IDS = 2_000_000


def group_key(*columns: str) -> Column:
    """Build a null-safe composite join key from string columns."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def enrich_with_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    lookup: DataFrame,
    new_cols: Mapping[str, Column],
) -> DataFrame:
    """Left join `rows` to `lookup` and add `new_cols`, replacing columns of the same name.

    `keys` maps lookup column names to expressions over `rows`. `lookup` must have at most one row
    per key. `new_cols` can reference the keys, lookup columns and, through `own`, input columns.
    Input columns are packed in a struct to avoid name collisions in the join. Hot keys are salted.
    """
    packed = rows.select(F.struct("*").alias("_row"), *_alias_columns(keys))
    joined = salted_join(packed, lookup, list(keys), "left")
    passthrough = [
        own(name).alias(name) for name in rows.columns if name.lower() not in new_cols
    ]
    return joined.select(*passthrough, *_alias_columns(new_cols))


def own(column: str) -> Column:
    """Reference an input column in the `new_cols` expressions of `enrich_with_lookup`."""
    return F.col("_row")[column]


def join_on_doc_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`. `ids` should be cheap to read, with at most two extra numeric columns.

    Up to `BROADCAST_IDS` ids are broadcast to avoid shuffling text. Above that, both sides shuffle.
    """
    return rows.join(
        F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how
    )


def exclude_doc_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`, preserving column order."""
    return join_on_doc_id(rows, ids.select("doc_id"), "left_anti").select(rows["*"])


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
