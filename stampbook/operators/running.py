"""Running totals and exact ranks over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stampbook.operators.joins import salted_join
from stampbook.storage.scratch import materialize


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running total of each amount, up to and including the current row.

    A window over `keys` would sort all of a key's rows in one task. Instead, rows are
    range-partitioned by (`keys`, `order`) and summed within partitions. Only a partition's last key
    can continue into the next, so one offset row per partition is carried over. `keys` may be
    empty; `order` should be unique within a key, and amounts must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    window = _with_cumulative_frame(Window.partitionBy("_slice", *keys).orderBy(*order))
    subtotals = partitioned.withColumns(
        {name: F.sum(col).over(window) for name, col in amounts.items()}
    )
    # Materialize because range boundaries vary between evaluations and the result is read twice.
    subtotals = materialize(subtotals, "running-totals")

    last_rows = subtotals.groupBy("_slice").agg(
        F.max(F.struct(*keys, *order, *amounts)).alias("end")
    )
    offset_window = _with_cumulative_frame(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = last_rows.select("_slice", "end.*").select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_carried__slice"),
        *[F.col(key).alias(f"_carried_{key}") for key in keys],
        *[
            F.sum(name).over(offset_window).alias(f"_carried_{name}")
            for name in amounts
        ],
    )
    join_cond = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in ("_slice", *keys)
    ]
    totals = {
        name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0)) for name in amounts
    }
    joined = subtotals.join(F.broadcast(offsets), join_cond, "left")
    return joined.withColumns(totals).drop("_slice", *offsets.columns)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's distinct values with cumulative row counts `below` (<) and `up_to` (<=)."""
    value_counts = df.groupBy(*keys, value_col).count()
    ranked = add_running_totals(
        value_counts, keys, [value_col], {"up_to": F.col("count")}
    )
    return ranked.select(
        *keys, value_col, (F.col("up_to") - F.col("count")).alias("below"), "up_to"
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact `median` per key, averaging the two middle values for even-sized groups.

    Spark's built-in `median` collects all of a group's values in one task. Keys and values must not
    be null, and `df` is read twice.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
    ranked = salted_join(
        compute_value_ranks(df, keys, value_col),
        sizes,
        keys,
        "inner",
        spread_by=value_col,
    )
    middle_values = ranked.filter(
        F.col("size").between(2 * F.col("below"), 2 * F.col("up_to"))
    )
    return middle_values.groupBy(*keys).agg(
        F.avg(value_col).cast("double").alias("median")
    )


def _with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
