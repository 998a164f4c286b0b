"""Mergeable quantile sketches, stored as DataFrames of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches are merged by summing their counts, so
results are independent of partitioning, merge order and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count each group's non-negative values per `bucket`. Zeros go in the null bucket."""
    bucket = F.ceil(
        F.log(BUCKET_GROWTH_FACTOR, F.nullif(F.col(value_col), F.lit(0)))
    ).alias("bucket")
    return df.filter(F.col(value_col) >= 0).groupBy(*group_cols, bucket).count()


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and named quantiles, accurate to within `RELATIVE_ERROR`."""
    window = Window.partitionBy(*group_cols)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    ranked = sketches.select(
        *group_cols,
        F.coalesce(bucket_value, F.lit(0.0)).alias("value"),
        F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket"))).alias("rank"),
        F.sum("count").over(window).alias("count"),
    )
    estimates = [
        F.min(
            F.when(F.col("rank") >= probability * F.col("count"), F.col("value"))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*group_cols).agg(F.max("count").alias("count"), *estimates)
